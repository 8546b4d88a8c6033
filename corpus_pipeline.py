"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its
output is checkpointed to Parquet and read back as the next stage's ``docs``, so a failure loses at most
one stage of work. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, when

from crystalyard.llm import decontamination, packing, quality, secret_scan, simhash
from crystalyard.llm.corpus import wrap_in_struct, read_table
from crystalyard.llm.tokenizing import resolve_tokenizer_path
from crystalyard.session import checkpoint_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts.

    Metrics cover the full text, and values exactly at a threshold pass. Duplicate rows get the same result.
    Other columns pass through regardless of their names or null values. Empty input yields empty output.
    """
    return quality.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ``doc_id`` in each SimHash group.

    Null and empty texts form one group, and long texts are hashed in full. Only one of any duplicate or tied rows
    is kept. Other columns pass through regardless of their names or null values. Empty input yields empty output.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item anywhere in their text, regardless of text length.

    Null and empty texts are kept. Duplicate rows get the same result, and a match on any item drops the row.
    Other columns pass through regardless of their names or null values. Empty input yields empty output.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping rows, updating ``text`` and ``n_chars`` only where a secret is found.

    Null and empty texts are unchanged, and long texts are scanned in full. Overlapping secrets share one mask, and
    duplicate rows are masked identically. Other columns pass through regardless of their names or null values.
    Empty input yields empty output.
    """
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(docs)
    )
    masked_df = secret_scan.mask_secrets(wrap_in_struct(docs, text=col("text")), model)
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        masked_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(expr("text != row.text"), masked_length).otherwise(col("row.n_chars")),
        )
    return masked_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's token IDs, followed by EOS token ID 1, into sequences of 4,096 tokens.

    Longer texts are split into chunks, and a null or empty text yields only the EOS token. Duplicate rows and rows
    with null IDs are all packed, and equal-length chunks are ordered deterministically. Other columns are ignored.
    Empty input yields empty output.
    """
    return packing.pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
