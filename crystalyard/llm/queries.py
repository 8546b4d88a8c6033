"""Jobs that apply each text operator to a directory of corpus tables and return row-level reports.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each as ``<table>.parquet``. Reports contain
checksums instead of texts and token IDs, so that two runs or two systems can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from crystalyard.llm import (
    capture_index,
    decontamination,
    infilling,
    packing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    token_files,
    toxicity,
    warc,
)
from crystalyard.llm.corpus import CLEAN_TEXT_SQL, read_table
from crystalyard.llm.spans import format_spans
from crystalyard.llm.tokenizing import resolve_tokenizer_path
from crystalyard.session import new_scratch_dir


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those spans, and all spans including the model's."""
    documents = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(documents)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return secret_scan.find_secrets(documents, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens with EOS token ID 1, and return each chunk's placement."""
    tokenizer = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer, end_id=1
    ).drop("ids")


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files with EOS token ID 0, then read them back and report each document."""
    folder = folder or new_scratch_dir(spark)
    tokenizer = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), folder, tokenizer, end_id=0
    )
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC, look up every URL in the index, then read back and report each record."""
    pages = read_table(spark, data_dir, "pages")
    folder = folder or new_scratch_dir(spark)
    warc.write_archive(pages, folder)
    return warc.read_captures(capture_index.lookup_urls(pages, folder), folder).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    policy: str = quality.STANDARD_POLICY.version,
) -> DataFrame:
    """Save the rule ledger and ablations, and return each document's main metrics, bitmask and pass/fail flags."""
    store = quality.LedgerStore(spark, folder)
    store.record(read_table(spark, data_dir, "documents"))
    return store.verdicts(quality.POLICIES[policy]).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failed_rules", "policy"),
    )


def toxicity_predictions(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity score and prediction. A quarter of the labels are ``held_out`` for evaluation."""
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    documents = read_table(spark, data_dir, "documents")
    settings = toxicity.ToxicityConfig(acquit_early=True)
    toxic_neighbours = F.filter("evidence", lambda neighbour: neighbour.toxic)
    return toxicity.score_toxicity(documents, labels, settings).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        array_join("terms", " ").alias("terms"),
        size(toxic_neighbours).alias("n_toxic_neighbours"),
        get(toxic_neighbours, 0).similarity.alias("toxic_similarity"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under a 32,000-piece vocabulary."""
    model = token_counts.UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), model)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retrieval score and verified overlap for each contaminated (document, benchmark item) pair."""
    documents = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    leaks = decontamination.find_leaks(documents, items)
    return leaks.select("doc_id", lit(True).alias("contaminated"), *leaks.columns[1:])


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot for 8 shards in 2 regions, and its shard after scaling to 9 in 3 regions."""
    content = expr(CLEAN_TEXT_SQL).cast("binary")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    rebalanced_shard = sharding.placement(
        col("doc_id"), sharding.build_uniform_tree(9)
    ).shard.alias("grown_shard")
    assigned = sharding.assign_shards(doc_sizes, sharding.build_uniform_tree(8))
    return assigned.select(
        *doc_sizes.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard,
        "region",
        "rack",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, seed span digest, and all spans (discovered ones as ``context``)."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    seeds = F.filter("spans", lambda span: span.pattern.isNull())

    def count_seeds(kind: str) -> Column:
        return (
            size(F.filter(seeds, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def relabel_discovered(span: Column) -> Column:
        return span.withField(
            "kind", when(span.pattern.isNull(), span.kind).otherwise("context")
        )

    return detections.select(
        "doc_id",
        *map(count_seeds, personal_data.KINDS),
        sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(transform("spans", relabel_discovered)).alias("spans"),
        (size("spans") - size(seeds)).cast("long").alias("n_context"),
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, fill-in-the-middle split, and digests of the transformed and restored text."""
    return infilling.fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2(infilling.restore_text(), 256).alias("restored_sha256"),
    )
