"""Test how many rows the loads shuffle and write. All user data in these tests is synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

import pytest

from dimhistory import USERS, DimensionSpec
from dimhistory.operators.sizing import SLICE_ROWS_SETTING
from dimhistory.sources.daily_log import DailyLog
from dimhistory.sources.keyed_table import KeyedTable
from dimhistory.sources.store import Store
from dimhistory.sources.tables import read_tables
from dimhistory.versioning.merge import plan_merge, get_merge_candidates
from dimhistory.versioning.staging import get_high_water_mark, stage_batch
from dimhistory.workspace import materialize
from tests.support import to_multiset, image, make_log_df, make_session

MINUTES_PER_DAY = 1440
PRICES_SPEC = DimensionSpec(key=("shop", "sku"), sequence="at", tracked=("price",))


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session in which a few hundred rows are too many to broadcast."""
    conf = {SLICE_ROWS_SETTING: "50", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    return make_session(spark, conf)


@contextmanager
def traffic(spark):
    """Count the rows ``shuffled`` and ``written`` by Spark jobs run inside the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["written"] += task_metrics["Output Metrics"]["Records Written"]


def make_texts_df(spark, ids, batch_id):
    df = spark.range(ids.start, ids.stop, ids.step, 1)
    return materialize(
        df.selectExpr("id", "md5(string(id)) AS text", f"{batch_id} AS turn")
    )


@pytest.mark.parametrize("step", [10, 200])
def test_upsert_into_all_buckets_does_not_shuffle_unchanged_rows(
    large_spark, tmp_path, step
):
    table = KeyedTable(Store(large_spark, str(tmp_path)), "table", ["id"])
    for size in (10_000, 1):
        table.upsert(make_texts_df(large_spark, range(size), 0))
    updates_df = make_texts_df(large_spark, range(0, 10_000, step), 1)
    with traffic(large_spark) as metrics:
        table.upsert(updates_df)
    assert 0 < metrics["shuffled"] < 4_000
    expected = [(row_id, int(row_id % step == 0)) for row_id in range(10_000)]
    assert to_multiset(table.read().select("id", "turn")) == to_multiset(expected)


def test_upserts_compact_bucket_files(large_spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dimhistory.sources.keyed_table.FILES_PER_BUCKET", 2)
    table = KeyedTable(Store(large_spark, str(tmp_path)), "table", ["id"])
    table.upsert(make_texts_df(large_spark, range(2000), 0))
    for batch_id in range(1, 5):
        table.upsert(make_texts_df(large_spark, range(batch_id, 2000, 40), batch_id))
        assert len(table.read().inputFiles()) <= 2 * len(table.store.segments("table"))
    assert table.read().count() == 2000


def make_prices_df(spark, ids, day):
    timestamp_expr = f"TIMESTAMP_NTZ '2025-06-0{day}' AS at"
    df = spark.range(ids.start, ids.stop, ids.step, 2)
    return df.selectExpr(
        "id % 7 AS shop", "md5(string(id)) AS sku", f"{day} AS price", timestamp_expr
    )


def test_single_shuffle_merge_matches_default_on_manually_edited_versions(
    sliced_spark, awkward_tables
):
    log_df, versions_df = read_tables(
        sliced_spark, awkward_tables, "user_log", "user_dim"
    )
    high_water_mark = get_high_water_mark(versions_df, USERS)
    staged_df = stage_batch(log_df, high_water_mark, USERS)
    candidates_df = get_merge_candidates(versions_df, USERS, high_water_mark)
    changes_df = plan_merge(
        candidates_df, staged_df, USERS, last_id=0, few_per_key=True
    )
    assert to_multiset(changes_df) == to_multiset(
        plan_merge(versions_df, staged_df, USERS, last_id=0)
    )


def test_daily_log_writes_one_file_per_day_when_tasks_span_many_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dimhistory.sources.daily_log.DAYS_PER_TASK", 2)
    log_df = make_log_df(
        spark,
        [
            image(user_id, "A", day * MINUTES_PER_DAY)
            for day in range(5)
            for user_id in range(40)
        ],
    )
    daily_log = DailyLog(spark, str(tmp_path), USERS)
    daily_log.write(materialize(log_df.repartition(4)), compact=False)
    assert len(daily_log.read().inputFiles()) == 5
    assert to_multiset(daily_log.read().drop("day")) == to_multiset(log_df)
