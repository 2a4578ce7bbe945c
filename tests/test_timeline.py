"""Test ordered operators against brute-force results, with and without hot-key slicing."""

import random
import time
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from dimhistory.operators.asof import as_of_join
from dimhistory.operators.folds import (
    FirstAfter,
    Lead,
    LastBefore,
    MaxBefore,
    RowNumber,
    Lag,
    RunningSum,
)
from dimhistory.operators.intervals import explode_range, label_islands
from dimhistory.operators.neighbours import nearest_lower
from dimhistory.operators.search import search_sorted
from dimhistory.operators.slices import MAX_SLICES, find_cuts
from dimhistory.operators.timeline import Timeline, annotate
from dimhistory.plans import facts, facts_sql, histories, histories_sql
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_executed_plan,
    make_df,
    make_session,
)

SCHEMA = "key string, at bigint, value bigint"


def make_skewed_rows(value_fn, count=600):
    """Generate rows with about a third on one hot key, a third on null and the rest spread out."""
    rng = random.Random(7)
    keys = (rng.choice(["hot", None, f"key {rng.randrange(40)}"]) for _ in range(count))
    return [(key, at, value_fn(rng, at)) for at, key in enumerate(keys)]


def with_preceding_and_following(rows):
    """Yield each row with the preceding and following rows for its key, both nearest first."""
    for row in rows:
        partition = [other for other in rows if other[0] == row[0]]
        index = partition.index(row)
        yield row, partition[:index][::-1], partition[index + 1 :]


@pytest.mark.parametrize("descending", [False, True])
def test_window_functions_match_brute_force(either_spark, descending):
    # Most values are null, so some slices have no value to propagate.
    rows = make_skewed_rows(
        lambda rng, _: rng.randrange(99) if rng.random() < 0.06 else None
    )
    df = make_df(either_spark, rows, SCHEMA)
    result_df = Timeline(df, ["key"], ["at"], descending).annotate(
        df,
        previous=Lag("value"),
        following=Lead("value"),
        last=LastBefore("value"),
        first=FirstAfter("value"),
        greatest=MaxBefore("value"),
        total=RunningSum("at"),
        position=RowNumber(),
    )
    expected = []
    for row, before, after in with_preceding_and_following(
        rows[::-1] if descending else rows
    ):
        values_before, values_after = (
            [value for _, _, value in frame] for frame in (before, after)
        )
        non_null_before = [value for value in values_before if value is not None]
        non_null_after = [value for value in values_after if value is not None]
        nearest = [
            next(iter(frame), None)
            for frame in (values_before, values_after, non_null_before, non_null_after)
        ]
        total = sum(at for _, at, _ in [row, *before])
        expected.append(
            (*row, *nearest, max(non_null_before, default=None), total, len(before) + 1)
        )
    assert to_multiset(result_df) == to_multiset(expected)


def test_only_hot_keys_are_sliced(sliced_spark):
    df = make_df(sliced_spark, make_skewed_rows(lambda *_: 0, count=6000), SCHEMA)
    timeline = Timeline(df, ["key"], ["at"])
    groups = timeline.sliced(df).groupBy(*timeline.group).count().collect()
    assert max(group["count"] for group in groups) < 6000 / 12
    slices_per_key = Counter(group.key for group in groups)
    assert {key for key, count in slices_per_key.items() if count > 1} == {"hot", None}


def test_timeline_uses_single_window_without_hot_keys(sliced_spark):
    df = sliced_spark.range(5000).select((col("id") % 500).alias("key"), "id")
    plan = get_executed_plan(annotate(df, ["key"], ["id"], previous=Lag("id")))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


VALUE_GENERATORS = {
    "ties": lambda rng, at: rng.randrange(12),
    "rising with dips": lambda rng, at: (
        at if rng.random() < 0.95 else rng.randrange(at + 1)
    ),
    "a mountain": lambda rng, at: -abs(at - 300),
    "falling after a low start": lambda rng, at: -at if at > 9 else -999,
}


@pytest.mark.parametrize(
    "levels, strictly", [("ties", True), *((name, False) for name in VALUE_GENERATORS)]
)
def test_nearest_lower_matches_brute_force(either_spark, levels, strictly):
    session = make_session(
        either_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    rows = make_skewed_rows(VALUE_GENERATORS[levels])
    df = make_df(session, rows, SCHEMA)
    timeline = Timeline(df, ["key"], ["at"])
    result_df = nearest_lower(timeline, df, col("value"), col("at"), strictly)

    def find_nearest(frame, threshold):
        return next(
            (at for _, at, value in frame if value <= threshold - strictly), None
        )

    expected = [
        (*row, find_nearest(a, row[2]), find_nearest(b, row[2]))
        for row, a, b in with_preceding_and_following(rows)
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_as_of_join_matches_latest_state_and_keeps_all_events(either_spark):
    states = [
        ("a", None, 0),
        ("a", 5, 1),
        ("a", 5, 2),
        ("a", 9, 3),
        (None, 1, 4),
        ("b", 7, 5),
    ]
    events = [
        ("a", 4),
        ("a", 5),
        ("a", 5),
        ("a", 99),
        ("a", None),
        (None, 5),
        ("b", 6),
        ("c", 5),
    ]
    joined_df = as_of_join(
        make_df(either_spark, events * 10, "key string, at bigint"),
        make_df(either_spark, states, "key string, since bigint, no bigint"),
        ["key"],
        at="at",
        since="since",
        tie_break="no",
        name="state",
    )
    expected_state_ids = [0, 2, 2, 3, None, None, None, None]
    expected = [
        (*event, state_id) for event, state_id in zip(events, expected_state_ids)
    ]
    assert to_multiset(joined_df.select("key", "at", "state.no")) == to_multiset(
        expected * 10
    )


@pytest.mark.parametrize(
    "touching, islands", [(True, [1, 1, 1, 1, 13]), (False, [1, 1, 1, 10, 13])]
)
def test_label_islands_groups_intervals_overlapping_a_long_interval(
    spark, touching, islands
):
    rows = [("a", 1, 10), ("a", 2, 3), ("a", 5, 6), ("a", 10, 12), ("a", 13, 14)]
    intervals_df = make_df(spark, rows, SCHEMA)
    labelled_df = label_islands(intervals_df, ["key"], "at", col("value"), [], touching)
    assert [row.island for row in labelled_df.orderBy("at").collect()] == islands


def test_explode_range_handles_long_and_empty_ranges(spark):
    ranges = [("long", 3, 2500), ("one", 4, 4), ("none", 5, 4), ("null", 1, None)]
    exploded_df = explode_range(
        make_df(spark, ranges, SCHEMA), "at", "value", "no"
    ).select("key", "no")
    assert to_multiset(exploded_df) == to_multiset(
        [("one", 4), *(("long", i) for i in range(3, 2501))]
    )


def test_binary_search_plans_quickly_at_max_depth(spark):
    evens = sequence(col("id"), lit(499_998), lit(2))
    points_df = spark.range(1).select(evens.alias("points"))
    probes_df = points_df.withColumn(
        "probe", explode(lit([-1, 0, 1, 2, 333_333, 499_998, 10**7]))
    )
    result_df = search_sorted(probes_df, "found", col("points"), col("probe"), 250_000)
    positions = sorted(row.found for row in result_df.select("found").collect())
    assert positions == [0, 1, 1, 2, 166_667, 250_000, 250_000]


@pytest.fixture
def deepest_search(monkeypatch):
    """Plan slices as if a key had the maximum number of cut points, and assert a time limit."""

    def find_cuts_at_max_depth(*args):
        cuts = find_cuts(*args)
        recorded_cuts.append(cuts)
        return cuts and replace(cuts, most_per_key=MAX_SLICES)

    monkeypatch.setattr(
        "dimhistory.operators.timeline.find_cuts", find_cuts_at_max_depth
    )
    recorded_cuts, start_time = [], time.monotonic()
    yield
    assert any(recorded_cuts) and time.monotonic() - start_time < 60


def test_annotate_plans_quickly_at_max_depth(sliced_spark, deepest_search):
    rows = make_skewed_rows(lambda rng, _: rng.randrange(99))
    result_df = annotate(
        make_df(sliced_spark, rows, SCHEMA), ["key"], ["at"], place=RowNumber()
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (*row, len(before) + 1)
            for row, before, _ in with_preceding_and_following(rows)
        ]
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (histories.scd2_full_history, histories_sql.SCD2_FULL_HISTORY),
        (facts.action_version_lookup, facts_sql.ACTION_VERSION_LOOKUP),
    ],
    ids=["chained versions", "takeovers"],
)
def test_history_queries_plan_quickly_at_max_depth(
    sliced_spark, awkward_tables, deepest_search, query, sql
):
    assert_matches_sql(query(sliced_spark, awkward_tables), awkward_tables, sql)
