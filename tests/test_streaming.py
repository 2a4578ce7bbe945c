"""Test that streaming jobs match batch results regardless of batching, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException
from dimhistory.jobs import maintenance
from dimhistory.plans import streams, streams_sql
from dimhistory.plans.common import (
    create_dimension,
    create_store,
)
from dimhistory.plans.ingestion_sql import INGEST_USER_BATCHES
from dimhistory.sources.tables import read_table
from dimhistory.streaming import aggregates, deliveries, histories
from dimhistory.streaming.loader import start_loader
from dimhistory.users import (
    ACTIONS_SCHEMA,
    IMAGE_COLUMNS,
    INBOX_SCHEMA,
    LOG_SCHEMA,
    USERS,
)
from tests.awkward_tables import user
from tests.support import (
    assert_matches_sql,
    make_df,
    image,
    make_log_df,
    timestamp_at_minute,
    summarize_versions,
)

NUM_BATCHES = 3


def make_out_of_order_batches(df):
    """Split rows round-robin so each batch spans the time range and duplicates are separated."""
    rows = df.collect()
    schema = ", ".join(" ".join(column) for column in df.dtypes)
    return [
        make_df(df.sparkSession, rows[offset::NUM_BATCHES], schema)
        for offset in range(NUM_BATCHES)
    ]


@pytest.fixture
def store(spark):
    return create_store(spark, "stream")


@pytest.fixture
def log(spark, awkward_tables):
    return read_table(spark, awkward_tables, "user_log")


@pytest.fixture
def action_parts(spark, awkward_tables):
    return make_out_of_order_batches(read_table(spark, awkward_tables, "user_actions"))


def inject_commit_failures(start_job, monkeypatch):
    """Fail the second micro-batch once just before its commit and once just after.

    Return a wrapper that restarts the job after each injected failure.
    """
    commit_once = deliveries.commit_once
    failure_points = ["after", "before"]

    def flaky_commit(store, handler, batch_df, batch_id):
        failure_point = (
            failure_points.pop() if batch_id == 1 and failure_points else None
        )

        def flaky_handler(df):
            handler(df)
            if failure_point == "before":
                raise OSError("planned crash")

        commit_once(store, flaky_handler, batch_df, batch_id)
        if failure_point:
            raise OSError("planned crash")

    def run_with_retries(*args):
        while True:
            query = start_job(*args)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as exc:
                if "planned crash" not in str(exc):
                    raise

    monkeypatch.setattr(deliveries, "commit_once", flaky_commit)
    return run_with_retries


LOG_JOBS = {
    "newest images": (
        lambda log, store: aggregates.start_latest_images(log, store, USERS),
        lambda store: aggregates.newest_images(store, USERS).read(),
        streams_sql.STREAM_CURRENT_USERS,
    ),
    "clean log": (
        lambda log, store: aggregates.start_log_deduplication(log, store, USERS),
        lambda store: store.read(aggregates.CLEAN_LOG),
        streams_sql.STREAM_DROP_RETRIES,
    ),
    "window totals": (
        aggregates.start_window_totals,
        lambda store: aggregates.window_totals(store).read(),
        streams_sql.STREAM_LOG_VOLUME,
    ),
    "lossless history": (
        lambda log, store: histories.start_full_history(log, store, USERS),
        lambda store: histories.full_history_table(store)
        .read()
        .withColumnRenamed("id", "log_id"),
        streams_sql.STREAM_FULL_HISTORY,
    ),
    "bursts": (
        histories.start_bursts,
        histories.read_bursts,
        streams_sql.STREAM_CHANGE_BURSTS,
    ),
}


def test_streaming_ingestion_matches_batch_ingestion(spark, small_tables):
    ingested_df = streams.stream_ingest_users(spark, small_tables)
    expected_sql = f"SELECT {', '.join(IMAGE_COLUMNS)} FROM ({INGEST_USER_BATCHES})"
    assert_matches_sql(ingested_df.select(*IMAGE_COLUMNS), small_tables, expected_sql)
    assert sorted(row.id for row in ingested_df.collect()) == list(
        range(1, ingested_df.count() + 1)
    )


def test_streaming_loader_reprocesses_all_input_after_rollback(spark, tmp_path):
    dimension = create_dimension(spark)
    landing_dir = str(tmp_path / "landing")

    def append_and_load(batch_id, trigger_interval=None):
        make_log_df(spark, [image(batch_id, "A", batch_id)], batch_id).write.mode(
            "append"
        ).parquet(landing_dir)
        return start_loader(
            deliveries.read_landing_stream(spark, landing_dir, LOG_SCHEMA),
            dimension,
            trigger_interval,
        )

    append_and_load(1).awaitTermination()
    append_and_load(2).awaitTermination()
    active_query = append_and_load(3, trigger_interval=1)
    active_query.processAllAvailable()
    maintenance.roll_back(dimension, timestamp_at_minute(1))
    make_log_df(spark, [image(4, "A", 4)], 4).write.mode("append").parquet(landing_dir)
    with pytest.raises(StreamingQueryException, match="start it again"):
        active_query.awaitTermination(120)

    append_and_load(5).awaitTermination()
    assert summarize_versions(dimension.read()) == [
        (batch_id, "A", batch_id, None) for batch_id in range(1, 6)
    ]
