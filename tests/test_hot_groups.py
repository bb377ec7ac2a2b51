"""Tests for joins, ordering and connected components on skewed data."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from sagwatch.operators import joins, ordering
from sagwatch.operators.components import contract_to_stars, connected_components
from tests.compare import get_query_plan
from tests.tables import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], how, spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert largest_partition_fraction(joined_df) < 0.25


def test_salted_join_keeps_keys_beyond_hot_key_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    df = spark.range(200).selectExpr("id", "id % 10 AS key")
    lookup_df = spark.range(10).toDF("key")
    assert (
        joins.salted_join(df, lookup_df, ["key"], "inner", spread_by="id").count()
        == 200
    )


@pytest.mark.parametrize(("lookup_rows", "salted"), [(10, False), (11, True)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, skewed, monkeypatch, lookup_rows, salted
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    joined_df = joins.lookup_join(
        skewed, spark.range(lookup_rows).toDF("key"), ["key"], "inner", spread_by="id"
    )
    assert ("SortMergeJoin" in get_query_plan(joined_df)) == salted


def test_block_join_matches_plain_join_and_balances_partitions(skewed):
    right_df = skewed.filter("id < 300").withColumnRenamed("id", "other")
    joined_df = joins.block_join(skewed, right_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key")
    )
    assert largest_partition_fraction(joined_df) < 0.25


def test_row_numbers_are_consecutive_across_partitions(skewed):
    numbered_df = ordering.add_global_row_number(
        skewed, ["key", "id"], "place", start=0
    )
    assert [
        row_number
        for *_, row_number in collect_sorted_rows(numbered_df, "key", "id", "place")
    ] == list(range(900))
    assert largest_partition_fraction(numbered_df) < 0.25


def test_parallel_top_k_matches_single_partition_result(skewed, monkeypatch):
    expected = collect_sorted_rows(
        ordering.get_top_n_rows(skewed, [F.desc("id")], 500, "place")
    )
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", 100)
    assert (
        collect_sorted_rows(
            ordering.get_top_n_rows(skewed, [F.desc("id")], 500, "place")
        )
        == expected
    )


def test_running_total_accumulates_across_partitions(spark):
    df = spark.range(600).selectExpr("id", "int(id >= 500) AS group")
    totals = collect_sorted_rows(
        ordering.running_total(df, ["group"], ["id"], "id", "total"), "id", "total"
    )
    assert [total for _, total in totals] == [
        *accumulate(range(500)),
        *accumulate(range(500, 600)),
    ]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_connected_components_of_chain_star_and_isolated_pairs(kind):
    nodes = Random(1).sample(range(2**62), 4_000)
    chain, (hub, *spokes), pairs = (
        nodes[:2_000],
        nodes[2_000:3_000],
        list(zip(nodes[3_000::2], nodes[3_001::2])),
    )
    edges = [
        *zip(chain, chain[1:]),
        *((hub, spoke) for spoke in spokes),
        *pairs,
        *pairs,
        (-1, -1),
    ]
    edges_df = create_df("node bigint, other bigint", edges).select(
        *(F.col(column).cast(kind) for column in ("node", "other"))
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.collect_list(F.col("node").cast("bigint")))
    )
    assert sorted(sorted(members) for _, members in components_df.collect()) == sorted(
        map(sorted, [chain, [hub, *spokes], *pairs])
    )


@pytest.mark.parametrize(
    "value", ["repeat('x', {}) AS name", "array(repeat('x', {})) AS names"]
)
def test_lookup_over_byte_limit_is_not_broadcast(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    narrow_df, wide_df = (
        spark.range(3).selectExpr("id", value.format(width)) for width in (9, 9_000)
    )
    assert joins.fits_broadcast(narrow_df) and not joins.fits_broadcast(wide_df)


def test_star_contraction_preserves_components(spark, monkeypatch):
    monkeypatch.setattr("sagwatch.operators.components.EDGES_PER_TASK", 100)
    edges_df = spark.range(0, 300, 1, 8).selectExpr("id AS node", "id + 2 AS other")
    components_df = (
        connected_components(contract_to_stars(edges_df))
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert collect_sorted_rows(components_df.drop("component")) == [(0, 151), (1, 151)]
