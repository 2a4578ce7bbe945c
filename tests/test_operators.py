import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, when

from dimhistory.operators.bloom import BloomFilter
from dimhistory.operators.components import connected_components
from dimhistory.operators.constraints import ConstraintError, enforce_constraints
from dimhistory.operators.keyed import (
    latest_per_key,
    lookup_join,
    selective_lookup_join,
)
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.sampling import sample_rows
from tests.support import to_multiset, get_executed_plan, make_df, make_session


def test_latest_per_key_uses_partial_aggregation(spark):
    rows = [
        ("a", 1, 1),
        ("a", 1, 2),
        ("a", None, 3),
        (None, 1, 4),
        (None, 2, 5),
        ("b", None, 6),
    ]
    latest_df = latest_per_key(
        make_df(spark, rows, "key string, at int, id int"), ["key"], ["at", "id"]
    )
    assert to_multiset(latest_df) == to_multiset(
        [("a", 1, 2), (None, 2, 5), ("b", None, 6)]
    )
    assert "partial_max_by" in get_executed_plan(latest_df)


def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    session = make_session(spark, settings)
    skewed_key = when(col("id") % 50 == 0, col("id")).otherwise(0).alias("key")
    df = session.range(100_000, numPartitions=8).select(skewed_key, "id")
    joined_df = lookup_join(
        df, df.groupBy("key").agg(F.max("id").alias("top")), ["key"]
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.sum(expr("top - id")))
    )


def test_selective_lookup_join_filters_table_before_shuffle(sliced_spark):
    session = make_session(sliced_spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = selective_lookup_join(
        session.range(100_000), session.range(-50, 100_000, 50), ["id"]
    )
    assert to_multiset(joined_df) == to_multiset([(i,) for i in range(0, 100_000, 50)])
    plan = get_executed_plan(joined_df)
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "BroadcastHashJoin [_block"
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_follow_sort_order(either_spark, partitions):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    df = (
        make_session(either_spark, settings)
        .range(3000)
        .toDF("value")
        .repartition(partitions)
    )
    actual = to_multiset(add_row_numbers(df, "no", [desc("value")], start=2**40))
    assert actual == to_multiset(
        [(2**40 + 2999 - value, value) for value in range(3000)]
    )


def test_connected_components_handles_long_chains_cycles_and_stars(either_spark):
    nodes = [f"node {i:03d}" for i in range(200)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:90]
    cycle = nodes[90:120]
    star = nodes[120:199]
    edges = [
        *pairwise(chain),
        *pairwise(cycle + cycle[:1]),
        *((star[0], node) for node in star),
    ]
    edges += [(nodes[-1], nodes[-1]), edges[0], edges[0][::-1]]
    roots_df = connected_components(
        make_df(either_spark, edges, "one string, other string")
    )
    components = (chain, cycle, star)
    assert to_multiset(roots_df) == to_multiset(
        [(node, min(c)) for c in components for node in c if node != min(c)]
    )


@pytest.mark.parametrize("size", [0, 100, 1001, 12_345, 20_000, 30_000])
def test_samples_have_exact_size_regardless_of_partitioning(spark, size):
    df = spark.range(20_000)
    sampled_ids = {row.id for row in sample_rows(df, size, seed=1).collect()}
    assert len(sampled_ids) == min(size, 20_000)
    assert sampled_ids == {
        row.id for row in sample_rows(df.repartition(5), size, seed=1).collect()
    }


def test_samples_are_uniform_and_independent_across_seeds(spark):
    df = spark.range(20_000)
    sample_1, sample_2 = (
        {row.id for row in sample_rows(df, 4000, seed).collect()} for seed in (1, 2)
    )
    assert sum(row_id < 10_000 for row_id in sample_1) == pytest.approx(2000, abs=120)
    assert len(sample_1 & sample_2) == pytest.approx(800, abs=100)


def test_enforce_constraints_reports_each_violation(spark):
    df = make_df(
        spark, [(1, ""), (1, None), (1, "NULL"), (None, "x")], "id int, name string"
    )
    with pytest.raises(ConstraintError) as exc_info:
        enforce_constraints(df, ["name"], col("id"))
    assert exc_info.value.violations == {
        "name_null": 1,
        "key_null": 1,
        "key_repeated": 2,
    }


@pytest.mark.parametrize("broadcast_blocks", [0, 10_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(
        "dimhistory.operators.bloom.MAX_BROADCAST_BLOCKS", broadcast_blocks
    )
    keys_df = spark.range(60_000).select(col("id").cast("string").alias("key"), "id")
    is_member = col("id") < 30_000
    probed_df = BloomFilter.build(keys_df.filter(is_member), ["key"]).probe(
        keys_df, "maybe"
    )
    hit_counts = dict(probed_df.groupBy(is_member).agg(count_if("maybe")).collect())
    assert hit_counts[True] == 30_000
    assert hit_counts[False] < 0.005 * 30_000
