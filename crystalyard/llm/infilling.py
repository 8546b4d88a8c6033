"""Fill-in-the-middle (FIM) transformation: split a text into three parts and move the middle to the end.

See Bavarian et al., "Efficient training of language models to fill in the middle" (2022). Split points fall
on boundaries between units such as lines. The ``regex`` library retains every capture of a repeated group, so
one full match of ``(unit)*`` gives the unit count and the end offset of each unit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    expr,
    left,
    lit,
    split_part,
    substr,
    substring,
    when,
)

from crystalyard.llm.corpus import CLEAN_TEXT_SQL
from crystalyard.llm.workers import ddl_to_arrow_type, distribute_package

LINES = r"[^\n]*\n|[^\n]+"
WORDS = r"\S+\s*|\s+"
CHARACTERS = r"[\s\S]"

_SPLIT_SCHEMA = "struct<n_units: long, prefix_end: int, middle_end: int>"


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting and reordering texts.

    The ``unit`` pattern, when repeated, must fully match any text. ``percent`` of the texts are transformed, and
    ``spm_percent`` of those use suffix-prefix-middle order. Change ``seed`` to get different split points, for
    example for each epoch.
    """

    unit: str = LINES
    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        for (i, sentinel), (j, other) in product(enumerate(self.sentinels), repeat=2):
            if (i != j and sentinel in other) or any(
                other.startswith(sentinel[offset:])
                for offset in range(1, len(sentinel))
            ):
                raise ValueError(
                    "sentinels must not contain or overlap each other, or texts could not be restored"
                )


def fill_in_middle(
    documents: DataFrame, settings: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM, adding the ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` columns.

    The split points and form are derived from the SHA-256 of the seed and ``doc_id``, so they are deterministic
    and duplicate rows produce identical results. A null ID is hashed as an empty string. If the two split points
    coincide, the middle is empty. The form is ``psm`` or ``spm``, according to the order of the parts, or ``plain``
    if the text is null, empty, contains a sentinel or was not sampled; plain texts pass through with null lengths.
    Lengths are in code points. Each text is processed within its row, with no truncation and no shuffle.
    Existing columns with the same names are overwritten. Empty input produces an empty result.
    """
    distribute_package(documents.sparkSession)
    text = expr(CLEAN_TEXT_SQL)
    sentinels = settings.sentinels
    digest = expr(f"sha2('{settings.seed}:' || coalesce(string(doc_id), ''), 256)")
    random_ints = [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    splits = _make_split_udf(settings.unit)(text, *random_ints[:2])

    is_plain = (text == "") | (random_ints[2] % 100 >= settings.percent)
    for sentinel in sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, "plain")
        .when(random_ints[3] % 100 < settings.spm_percent, "spm")
        .otherwise("psm")
    )

    prefix = concat(lit(sentinels.prefix), left(text, splits.prefix_end))
    middle = concat(
        lit(sentinels.middle),
        substr(text, splits.prefix_end + 1, splits.middle_end - splits.prefix_end),
    )
    suffix = concat(lit(sentinels.suffix), substr(text, splits.middle_end + 1))
    is_transformed = col("form") != "plain"
    return documents.withColumn("form", form).withColumns(
        {
            "n_units": splits.n_units,
            "prefix_chars": when(is_transformed, splits.prefix_end).cast("long"),
            "middle_chars": when(
                is_transformed, splits.middle_end - splits.prefix_end
            ).cast("long"),
            "output": _select_by_form(
                psm=concat(prefix, suffix, middle),
                spm=concat(suffix, prefix, middle),
                plain=text,
            ),
        }
    )


def restore_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text using only the ``output`` and ``form`` columns."""
    prefix, suffix, middle = map(lit, sentinels)

    def extract_between(opening: Column, closing: Column) -> Column:
        return split_part(split_part("output", opening, lit(2)), closing, lit(1))

    middle_text = split_part("output", middle, lit(2))
    return _select_by_form(
        psm=concat(
            extract_between(prefix, suffix),
            middle_text,
            extract_between(suffix, middle),
        ),
        spm=concat(
            extract_between(prefix, middle),
            middle_text,
            extract_between(suffix, prefix),
        ),
        plain=col("output"),
    )


def choose_split_points(
    units_pattern: regex.Pattern, text: str, *random_ints: int
) -> tuple[int, ...]:
    """Return the number of units in ``text``, followed by the sorted boundary offsets selected by ``random_ints``."""
    match = units_pattern.fullmatch(text)
    if match is None:
        raise ValueError(
            f"repeating the unit does not cover every text: {units_pattern.pattern}"
        )
    boundaries = [0, *match.ends(1)]
    return len(boundaries) - 1, *sorted(
        boundaries[value % len(boundaries)] for value in random_ints
    )


def _make_split_udf(unit: str) -> Callable[..., Column]:
    # The atomic group prevents backtracking into a unit, so the text has a single left-to-right segmentation.
    units_pattern = regex.compile(f"((?>{unit}))*")
    splits_type = ddl_to_arrow_type(_SPLIT_SCHEMA)

    def compute_splits(
        texts: pa.Array, first_random_ints: pa.Array, second_random_ints: pa.Array
    ) -> pa.Array:
        rows = zip(texts, first_random_ints.to_pylist(), second_random_ints.to_pylist())
        return pa.array(
            [
                choose_split_points(units_pattern, text.as_py(), *random_ints)
                for text, *random_ints in rows
            ],
            splits_type,
        )

    return arrow_udf(compute_splits, _SPLIT_SCHEMA)


def _select_by_form(psm: Column, spm: Column, plain: Column) -> Column:
    return (
        when(col("form") == "psm", psm).when(col("form") == "spm", spm).otherwise(plain)
    )
