"""Test the pipeline from raw documents to packed pieces. The low-quality text and the credential are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.llm.test_packing import reference_pieces

BENCHMARK_ITEM = generate_text(-1.5, 30)
TEXT_WITH_SECRET = (
    f'{generate_text(3, 60)} token = "9f86d081884c7d659a2feaa0c55ad015" ends it.'
)
MASKED_TEXT = f'{generate_text(3, 60)} token = "[SECRET]" ends it.'


@pytest.fixture
def corpus(spark, tmp_path):
    table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_packed_output_reflects_all_stages(spark, corpus):
    documents = [
        (1, generate_text(1, 400)),
        (2, generate_text(1, 400).replace("\n", "  ")),
        (3, TEXT_WITH_SECRET),
        (4, f"{generate_text(4, 80)} {BENCHMARK_ITEM}"),
        (5, generate_text(5, 80).replace(" ", "### ")),
        (6, None),
    ]
    make_documents_df(spark, documents).write.parquet(str(corpus / "documents.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(corpus))
    assert rows(pieces_df.drop("sequence_id", "offset")) == reference_pieces(
        [documents[0], (3, MASKED_TEXT)], 4096
    )


@pytest.mark.parametrize(("number", "n_kept"), [(0, 6), (1, 9), (2, 13), (3, 13)])
def test_stage_preserves_or_drops_edge_case_rows(spark, corpus, number, n_kept):
    documents_df = make_documents_df(spark, make_edge_case_documents()).withColumn(
        "n_chars", lit(None).cast("long")
    )
    output_df = corpus_pipeline.STAGES[number][1](spark, documents_df, str(corpus))
    output_rows = rows(output_df)
    assert output_df.dtypes == documents_df.dtypes
    assert len(output_rows) == n_kept and set(output_rows) <= set(rows(documents_df))


def test_masking_updates_n_chars_only_for_modified_texts(spark, corpus):
    documents_df = make_documents_df(
        spark, [(1, "Nothing to hide."), (3, TEXT_WITH_SECRET)]
    ).withColumn("n_chars", lit(-1))
    masked_df = corpus_pipeline.mask_secrets(spark, documents_df, str(corpus))
    assert rows(masked_df.select("doc_id", "text", "n_chars")) == [
        (1, "Nothing to hide.", -1),
        (3, MASKED_TEXT, len(MASKED_TEXT)),
    ]


def test_pipeline_handles_empty_input(spark, corpus):
    make_documents_df(spark, []).write.parquet(str(corpus / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(corpus))) == []
