from __future__ import annotations

import pytest

from tests.tables import LARGE_DATA_CONFIG


@pytest.fixture(autouse=True)
def a_few_partitions(configure):
    """Shuffle even small inputs across multiple partitions and disable automatic broadcast joins."""
    configure({**LARGE_DATA_CONFIG, "spark.sql.shuffle.partitions": "3"})
