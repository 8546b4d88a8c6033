"""Plan and evaluate searches by anion and element count, and parse search responses."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    count_distinct,
    explode,
    expr,
    format_string,
    inline,
    lit,
    posexplode,
    when,
)

from crystalyard.functions import search_xml
from crystalyard.operators.responses import filter_accepted_responses
from crystalyard.operators.skew import lookup, measured

# The service's query template for one search, and the only collection that searches cover.
SEARCH_QUERY_TEMPLATE = "composition : %s AND numberofelements : %s"
SEARCHED_COLLECTION = "EXPERIMENTAL_INORGANIC"

SEARCH_KEY = ["anion", "num_elements"]
_LINEAGE_COLUMNS = ["response_id", "run_id", "received_at", *SEARCH_KEY]


def build_search_grid(runs: DataFrame) -> DataFrame:
    """Build each non-test run's searches: the cross product of its anions and element counts, as entered."""
    return (
        runs.filter("NOT test_mode")
        .selectExpr(
            "run_id", "element_counts", "posexplode(anions) AS (outer_place, anion)"
        )
        .selectExpr("*", "posexplode(element_counts) AS (inner_place, num_elements)")
        .select(
            "run_id",
            expr("outer_place * size(element_counts) + inner_place + 1 AS cell"),
            *SEARCH_KEY,
            format_string(SEARCH_QUERY_TEMPLATE, *SEARCH_KEY).alias("search_text"),
        )
    )


def catalog_search(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """Evaluate searches against the catalog, returning one row per entry and distinct matching search."""
    candidates = catalog.filter(
        col("collection_name") == SEARCHED_COLLECTION
    ).selectExpr(
        "id", "explode(array_distinct(species)) AS anion", "n_elements AS num_elements"
    )
    search_keys = measured(searches.select(SEARCH_KEY).dropna().distinct())
    return lookup(candidates, search_keys, SEARCH_KEY, "left_semi")


def find_matching_entries(
    catalog: DataFrame, anions: Sequence[str], element_counts: Sequence[int]
) -> DataFrame:
    """Return the catalog rows that match any of a run's searches, with the match count as ``n_hits``.

    Requires no join. A duplicate anion or element count repeats the search, so it is counted again.
    """
    _validate_search_args(anions, element_counts)
    match_flags = [
        when(
            (col("n_elements") == count) & array_contains("species", anion), 1
        ).otherwise(0)
        for anion, count in product(anions, element_counts)
    ]
    return (
        catalog.filter(col("collection_name") == SEARCHED_COLLECTION)
        .filter(col("n_elements").isin(*element_counts))
        .filter(arrays_overlap("species", lit(list(anions))))
        .withColumn("n_hits", sum(match_flags).cast("bigint"))
    )


def matches_search(anions: Sequence[str], element_counts: Sequence[int]) -> Column:
    """Return a predicate matching responses to the given searches, regardless of which run requested them."""
    _validate_search_args(anions, element_counts)
    return col("anion").isin(*anions) & col("num_elements").isin(*element_counts)


def parse_hit_lists(searches: DataFrame) -> DataFrame:
    """Return one row per accepted search response, with its entry IDs in the ``ids`` array.

    Responses are deduplicated before tokenizing, so duplicates add little cost. Supports streaming DataFrames.
    """
    responses = _get_response_texts(searches)
    return responses.select(
        *_LINEAGE_COLUMNS, search_xml.valid_tokens("text").alias("ids")
    )


def parse_search_hits(searches: DataFrame) -> DataFrame:
    """Like ``parse_hit_lists``, but exploded to one row per ``id``, including duplicates. ``pos`` is 1-based."""
    responses = _get_response_texts(searches)
    exploded_ids = posexplode(search_xml.valid_tokens("text")).alias("pos", "id")
    return responses.select(*_LINEAGE_COLUMNS, exploded_ids).withColumn(
        "pos", expr("pos + 1")
    )


def count_rejected_id_tokens(searches: DataFrame) -> DataFrame:
    """Count the occurrences per response of each token that ``parse_search_hits`` drops."""
    token = explode(search_xml.rejected_tokens("text")).alias("token")
    return (
        _get_response_texts(searches)
        .select(*_LINEAGE_COLUMNS, token)
        .groupBy("response_id", "token", "run_id", *SEARCH_KEY)
        .agg(F.count("*").alias("n"))
    )


def parse_search_hits_lenient(searches: DataFrame) -> DataFrame:
    """Like ``parse_search_hits``, but with lenient XML parsing; see ``search_xml.extract_ids_lenient``.

    A body truncated in the middle of a number may end with a partial ID.
    That row has ``maybe_cut`` set and should not be downloaded.
    """
    responses = filter_accepted_responses(searches).dropDuplicates(["response_id"])
    return (
        responses.select(
            *_LINEAGE_COLUMNS, inline(array(search_xml.extract_ids_lenient("body")))
        )
        .selectExpr(*_LINEAGE_COLUMNS, "ids", "IF(maybe_cut, size(ids), 0) AS cut_at")
        .selectExpr("*", "posexplode(ids) AS (place, id)")
        .selectExpr(
            "response_id",
            "place + 1 AS pos",
            "run_id",
            *SEARCH_KEY,
            "id",
            "place + 1 = cut_at AS maybe_cut",
        )
    )


def union_hits(catalog_hits: DataFrame, response_hits: DataFrame) -> DataFrame:
    """Union catalog and response hits, then count each ID's rows per source and its distinct searches."""
    all_hits = catalog_hits.selectExpr(
        "id", *SEARCH_KEY, "1 AS from_catalog", "0 AS from_responses"
    ).union(response_hits.selectExpr("id", *SEARCH_KEY, "0", "1"))
    return all_hits.groupBy("id").agg(
        F.sum("from_catalog").alias("catalog_hits"),
        F.sum("from_responses").alias("response_hits"),
        count_distinct(*SEARCH_KEY).alias("n_searches"),
    )


def _validate_search_args(anions: Sequence[str], element_counts: Sequence[int]) -> None:
    if isinstance(anions, str) or not anions or not element_counts:
        raise ValueError(
            "a search needs a list of anions and a list of element counts, neither empty"
        )


def _get_response_texts(searches: DataFrame) -> DataFrame:
    responses = filter_accepted_responses(searches).select(
        *_LINEAGE_COLUMNS, search_xml.idnums_text("body").alias("text")
    )
    return responses.dropDuplicates(["response_id"])
