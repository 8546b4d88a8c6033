"""Tests that the operators for large and skewed data return exact results and balance work across partitions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, last, lit, nullif, rand, spark_partition_id

from crystalyard.operators import components, skew
from crystalyard.operators.components import group_connected_members
from crystalyard.operators.ordering import (
    SLICE_COLUMN,
    SplitWindow,
    with_row_number,
    with_running_totals,
)
from tests.compare import physical_plan, rows

pytestmark = pytest.mark.usefixtures("as_if_large")

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 1000) AS key"
    )


def max_partition_fraction(df) -> float:
    sizes = Counter(
        df.select("*", spark_partition_id().alias("task")).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def test_lookup_against_aggregate_splits_skewed_partition_unlike_plain_join(
    skewed, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    counts_df = skewed.groupBy("key").count()
    plain_df = skewed.join(counts_df, "key", "left")
    split_df = skew.lookup(skewed, counts_df, ["key"])
    assert rows(split_df) == rows(plain_df.select(split_df.columns))
    assert (
        max_partition_fraction(plain_df) > 0.5 > 0.2 > max_partition_fraction(split_df)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    salted_df = skew.salted_lookup(skewed, lookup_df, ["key"], how)
    assert rows(salted_df) == rows(
        skewed.join(lookup_df, "key", how).select(salted_df.columns)
    )


def test_salting_distributes_hot_key_without_aqe(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        max_partition_fraction(
            skew.salted_lookup(
                skewed, spark.range(500).selectExpr("id AS key", "1 AS value"), ["key"]
            )
        )
        < 0.25
    )
    group_size_df = skew.with_group_size(skewed, ["key"], ["id"], "size")
    assert max_partition_fraction(group_size_df) < 0.25
    assert rows(group_size_df.select("size").distinct()) == [(60,), (N_ROWS // 2,)]


@pytest.mark.parametrize("costly_rows", [False, True])
@pytest.mark.parametrize(
    ("limit", "join"), [("1m", "BroadcastHashJoin"), ("1k", "SortMergeJoin")]
)
def test_size_aware_lookup_is_balanced_with_or_without_broadcast(
    spark, skewed, configure, limit, join, costly_rows
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": limit,
        }
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    joined_df = skew.size_aware_lookup(
        skewed, lookup_df, ["key"], costly_rows=costly_rows
    )
    assert join in physical_plan(joined_df) and max_partition_fraction(joined_df) < 0.25
    assert rows(joined_df) == rows(
        skewed.join(lookup_df, "key", "left").select(joined_df.columns)
    )


def test_hot_keys_are_detected_with_many_shuffle_partitions(spark, skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "100000",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    salted_df = skew.salted_lookup(
        skewed.coalesce(2),
        spark.range(1).selectExpr("id AS key", "1 AS value"),
        ["key"],
    )
    configure({"spark.sql.shuffle.partitions": "8"})
    assert "_salt" in physical_plan(salted_df) and rows(
        salted_df.agg(F.sum("value"))
    ) == [(N_ROWS // 2,)]


def test_apply_per_distinct_value_computes_each_value_once_and_distributes_hot_key(
    skewed, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    input_df = skewed.withColumn("key", nullif("key", lit(1)))
    result_df = skew.apply_per_distinct_value(
        input_df, "key", ["id"], lambda df: df.withColumn("draw", rand(1))
    )
    assert result_df.count() == N_ROWS and max_partition_fraction(result_df) < 0.35
    assert (
        result_df.select("key", "draw").dropna(subset="draw").distinct().count() == 501
    )


def test_only_hot_keys_have_replicated_lookup_rows_on_large_cluster(
    spark, configure, as_if_large, monkeypatch
):
    input_df = spark.range(300_000).selectExpr(
        "id", "if(id % 10 = 0, 0, id % 50000) AS key"
    )
    lookup_dfs, original_lookup = [], skew.lookup
    monkeypatch.setattr(
        skew,
        "lookup",
        lambda *args: lookup_dfs.append(args[1]) or original_lookup(*args),
    )
    monkeypatch.setattr(skew, "task_count", lambda session: 4096)
    skew.apply_per_distinct_value(
        input_df, "key", ["id"], lambda distinct_df: distinct_df.coalesce(4)
    )
    rows_per_key = dict(rows(lookup_dfs[0].groupBy("key").count()))
    assert (
        rows_per_key.pop(0) > 4096 / 10
        and len(rows_per_key) == 45_000
        and set(rows_per_key.values()) == {1}
    )


def test_row_count_and_size_are_measured_during_materialization(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    text_df = spark.range(5, numPartitions=3).selectExpr(
        "id", "repeat('x', 3000) AS text"
    )
    all_cols = skew.counted(text_df, last=F.max("id"))
    id_only = skew.counted(text_df, weighed=["id"])
    assert (all_cols.n_rows, all_cols.is_small, all_cols.metrics, id_only.is_small) == (
        5,
        False,
        {"last": 4},
        True,
    )
    for empty_df in (
        text_df.limit(0),
        text_df.filter("id < 0").distinct().join(text_df, "id").select("id"),
    ):
        assert skew.counted(empty_df).n_rows == 0


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts = {"hot": 50_001, "exact": 500, "single": 1}
    repeated_df = skew.repeat_rows(
        spark.createDataFrame(counts.items(), "name string, n bigint"), "n", piece=500
    )
    assert dict(rows(repeated_df.groupBy("name").count())) == counts
    assert max_partition_fraction(repeated_df) < 0.25


def test_fits_broadcast_checks_measured_size_against_threshold(spark, configure):
    assert not skew.fits_broadcast(spark.range(1))
    configure({"spark.sql.autoBroadcastJoinThreshold": "10KB"})
    assert skew.fits_broadcast(spark.range(10))
    assert not skew.fits_broadcast(
        spark.range(1).selectExpr("repeat('x', 20000) AS text")
    )


def test_split_window_matches_plain_window(skewed):
    input_df = skewed.selectExpr(
        "*", "IF(id % 20011 = 0 OR id % 14 = 1, id, NULL) AS sparse"
    )
    split_window = SplitWindow(["key"], ["id"])
    sliced_df = split_window.slice(input_df)
    assert sliced_df.filter("key = 0").select(SLICE_COLUMN).distinct().count() > 2

    asc_window = Window.partitionBy("key").orderBy("id")
    desc_window = Window.partitionBy("key").orderBy(desc("id"))
    expected_df = input_df.select(
        "*",
        last("sparse", True).over(
            asc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        last("sparse", True).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.sum("id").over(asc_window),
    )
    actual_df = split_window.running_sum(
        split_window.following(
            split_window.previous(sliced_df, "sparse", "before"), "sparse", "after"
        ),
        "id",
        "total",
    )
    assert rows(actual_df.drop(SLICE_COLUMN)) == rows(expected_df)


def test_global_row_numbers_and_running_totals_continue_across_slices(spark):
    shuffled_df = spark.range(5000).repartition(3)
    assert rows(with_row_number(shuffled_df, ["id"], "place")) == [
        (n, n) for n in range(5000)
    ]
    assert rows(with_running_totals(shuffled_df, ["id"], total="id")) == [
        (n, n * (n + 1) // 2) for n in range(5000)
    ]


@pytest.mark.parametrize("edges_per_block", [150, 100_000])
def test_connected_components_of_long_chain_hub_and_random_links(
    spark, edges_per_block
):
    rng = random.Random(4)
    members = [str(number) for number in rng.sample(range(10_000), 1500)]
    links = [members[i : i + 2] for i in range(600)] + [members[700:1000]]
    links += [rng.sample(members[1000:], rng.randint(1, 3)) for _ in range(200)]

    groups = []
    for link in map(set, links):
        overlapping = [group for group in groups if group & link]
        groups = [group for group in groups if not group & link] + [
            link.union(*overlapping)
        ]
    expected = sorted(
        (member, min(group), len(group))
        for group in groups
        if len(group) > 1
        for member in group
    )

    memberships_df = spark.createDataFrame(
        [(member, key) for key, link in enumerate(links) for member in link * 2],
        "member string, link int",
    )
    assert rows(group_connected_members(memberships_df, edges_per_block)) == expected


def test_component_gets_one_label_when_block_spans_partitions(spark, monkeypatch):
    label_blocks = components._names_within_blocks
    monkeypatch.setattr(
        components,
        "_names_within_blocks",
        lambda edges, seed: label_blocks(edges.repartition(3), seed),
    )
    labels = rows(
        components.label_connected_components(
            spark.range(12).selectExpr("id AS a", "id + 1 AS b")
        )
    )
    assert [vertex for vertex, _ in labels] == list(range(13)) and len(
        {label for _, label in labels}
    ) == 1


def test_single_block_graph_converges_in_one_pass_regardless_of_partitioning(
    spark, monkeypatch
):
    def repartition_and_label(blocks, seed):
        pass_seeds.append(seed)
        return label_blocks(blocks.repartition(16), seed)

    pass_seeds = []
    label_blocks = components._names_within_blocks
    monkeypatch.setattr(components, "_names_within_blocks", repartition_and_label)
    labels = rows(
        components.label_connected_components(
            spark.range(40).selectExpr("id AS a", "id + 1 AS b")
        )
    )
    assert [vertex for vertex, _ in labels] == list(range(41)) and len(
        {label for _, label in labels}
    ) == 1
    assert pass_seeds == [0]
