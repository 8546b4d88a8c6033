"""Small test corpora. All texts in this module are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import get_scale_dir

Document = tuple[int | None, str | None]

# Names that the operators use for internal columns and lambda variables.
CONFLICTING_COLUMNS = """row words word body k value place salt first n measured fingerprint row_id item length key digest payload
counts content number name n_words failed_rules secrets shard slot score toxic n_tokens ids start
_salt _slice""".split()

_SYLLABLES = "an be co di en fa go hi ju ka le mo nu or pa re si tu ve wo".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, up to three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty, blank, very long and non-ASCII texts, and duplicate rows and IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "one"),
        (905, generate_text(905, 30_000)),
        (906, "x" * 20_000),
        (907, "\ufeffÜnï ΟΔΟΣ 日本語 😀 a\xa0b c d \x00 e\x85f g h i j k"),
        (908, generate_text(908, 60)),
        (908, generate_text(908, 60)),
        (908, generate_text(909, 60)),
        (None, generate_text(910, 60)),
        (None, None),
        (-(2**63), generate_text(911, 20)),
    ]


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that collide with internal operator names."""
    return with_conflicting_columns(
        table(spark, documents, doc_id=pa.int64(), text=pa.string()).repartition(3)
    )


def table(
    spark: SparkSession, records: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame through Arrow so that reading it does not require a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in records], pa.schema(column_types)
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def read_shared_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a shared test table as a list of tuples."""
    arrow_table = pq.read_table(
        Path(get_scale_dir(scale), f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
