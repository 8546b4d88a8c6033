"""Compare properties with the catalog and over time to detect positional matching errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from crystalyard.functions.ids import is_entry_id
from crystalyard.operators.components import group_connected_members
from crystalyard.operators.ordering import SplitWindow
from crystalyard.operators.properties import (
    ARRIVAL_ORDER,
    VALUES,
    filter_miscounted_chunks,
    parse_property_rows,
)
from crystalyard.operators.skew import lookup, salted_lookup
from crystalyard.session import checkpoint, checkpoint_to_parquet


def build_property_history(property_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per ID, collapsing consecutive equal observations into one version.

    A version is valid from its first observation until the first observation of the next one.
    """
    window = SplitWindow(["id"], ARRIVAL_ORDER)
    observations = window.slice(
        property_rows.select("id", *ARRIVAL_ORDER, struct(*VALUES).alias("observed"))
    )
    observations = window.previous(observations, "observed", "before")
    observations = observations.withColumn(
        "changed", expr("int(observed IS DISTINCT FROM before)")
    )
    observations = window.running_sum(observations, "changed", "number")

    # Every observation counts toward its own version; a change also closes the previous version.
    version_events_sql = """inline(array(
        named_struct('version_no', number, 'own', true),
        named_struct('version_no', IF(changed = 1, number - 1, 0), 'own', false)))"""
    return (
        observations.selectExpr("id", "received_at", "observed", version_events_sql)
        .filter("version_no > 0")
        .groupBy("id", "version_no")
        .agg(
            expr("any_value(observed) FILTER (WHERE own) AS observed"),
            expr("min(received_at) FILTER (WHERE own) AS valid_from"),
            expr("min(received_at) FILTER (WHERE NOT own) AS valid_to"),
            expr("count_if(own) AS n_seen"),
        )
        .select("id", "version_no", "observed.*", "valid_from", "valid_to", "n_seen")
    )


def find_misaligned_chunks(property_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the rows in each accepted response that have the collection code of another requested ID.

    The collected arrays are bounded by the size of one request.
    """
    is_mismatch = "collection_code != catalog_code"
    return (
        salted_lookup(
            property_rows.drop("received_at", "structured_formula"),
            _get_catalog_codes(catalog),
            ["id"],
        )
        .groupBy("chunk_id", "run_id")
        .agg(
            count("*").alias("n_rows"),
            expr("count(collection_code, catalog_code) AS n_compared"),
            expr(
                f"collect_list(IF({is_mismatch}, collection_code, NULL)) AS wrong_codes"
            ),
            collect_set("catalog_code").alias("requested_codes"),
        )
        .selectExpr(
            "chunk_id",
            "run_id",
            "n_rows",
            "n_compared",
            "bigint(size(wrong_codes)) AS n_wrong",
            "bigint(size(filter(wrong_codes, code -> array_contains(requested_codes, code)))) AS n_moved",
        )
        .withColumn("misaligned", expr("n_moved > 0"))
    )


def salvage_rejected_chunks(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recover rows from responses with a row count mismatch, using the collection code as the join key.

    Returns one row per response and requested ID. Values are null if the catalog has no code for the
    ID, another ID in the request has the same code, or no response row has that code.
    """
    rejected_chunks = filter_miscounted_chunks(chunks)
    requested_ids = rejected_chunks.selectExpr(
        "chunk_id", "explode(ids) AS id"
    ).distinct()
    ids_per_code = count("*").over(Window.partitionBy("chunk_id", "catalog_code"))
    ids_with_codes = salted_lookup(
        requested_ids, _get_catalog_codes(catalog), ["id"]
    ).select(
        "chunk_id", "id", when(ids_per_code == 1, col("catalog_code")).alias("code")
    )
    first_rows = (
        parse_property_rows(rejected_chunks)
        .groupBy("chunk_id", col("collection_code").alias("code"))
        .agg(F.min(struct("pos", *VALUES)).alias("first_row"))
    )
    return ids_with_codes.join(first_rows, ["chunk_id", "code"], "left").select(
        "chunk_id", "id", "first_row.*"
    )


def find_conflict_groups(catalog: DataFrame, property_rows: DataFrame) -> DataFrame:
    """Find connected components of IDs linked, directly or transitively, by a shared collection code."""
    edge_exprs = ["id AS member", "collection_code AS link"]
    edges = checkpoint_to_parquet(
        catalog.selectExpr(edge_exprs)
        .union(property_rows.selectExpr(edge_exprs))
        .dropna()
        .distinct()
    )
    members = checkpoint(group_connected_members(edges))
    component_edges = lookup(edges, members, ["member"], "inner")
    code_counts = component_edges.groupBy("component").agg(
        count_distinct("link").alias("n_codes")
    )
    return lookup(members, code_counts, ["component"]).selectExpr(
        "member AS id", "component AS group_id", "n_members AS group_size", "n_codes"
    )


def merge_into_catalog(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert non-null incoming values into the catalog and record the result in ``merge_action``.

    An unknown ID is inserted if it is well-formed and has at least one non-null value. No rows are deleted.
    """
    incoming = changes.dropna(how="all", subset=VALUES).select(
        "id", struct(*VALUES).alias("incoming")
    )
    merged_columns = {name: coalesce(f"incoming.{name}", name) for name in VALUES}
    is_changed = " OR ".join(
        f"coalesce(incoming.{name}, {name}) IS DISTINCT FROM {name}" for name in VALUES
    )
    action = expr(
        f"IF(stored IS NULL, 'inserted', IF({is_changed}, 'updated', 'unchanged'))"
    )
    return (
        catalog.withColumn("stored", lit(True))
        .join(incoming, "id", "full")
        .filter(isnotnull("stored") | is_entry_id("id"))
        .withColumns({**merged_columns, "merge_action": action})
        .drop("stored", "incoming")
    )


def _get_catalog_codes(catalog: DataFrame) -> DataFrame:
    return catalog.filter("collection_code IS NOT NULL").selectExpr(
        "id", "collection_code AS catalog_code"
    )
