"""Fault injection for simulating a job crash at a specific call."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def crash_after(owner: object, method: str, call: int = 1):
    """Patch ``method`` on a class or module to raise after call number ``call`` completes, and assert that the block fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise OSError("simulated crash")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(owner, method, wrapper)
        yield
