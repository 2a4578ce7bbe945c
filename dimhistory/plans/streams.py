"""Replay stored tables through the streaming jobs, stopping and resuming after each batch."""

from collections.abc import Callable
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from dimhistory.functions.times import instant
from dimhistory.jobs.ingest import user_log
from dimhistory.jobs.loader import create_if_absent
from dimhistory.plans.common import (
    FIXED_NOW,
    clone_dimension,
    clone_log,
    create_dimension,
    create_store,
)
from dimhistory.sources.change_log import ChangeLog
from dimhistory.sources.tables import read_table, read_tables
from dimhistory.streaming import actions, aggregates, histories
from dimhistory.streaming.ingest import start_ingest
from dimhistory.streaming.loader import POLL_SECONDS, await_poll, follow, start_loader
from dimhistory.streaming.replay import halves, replay
from dimhistory.users import LOG_SCHEMA, USERS
from dimhistory.versioning.schedule import collect_poll_schedule
from dimhistory.workspace import new_shared_path


def _split_log_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return halves(read_table(spark, data_dir, "user_log"), "arrived_at")


def _split_action_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return halves(read_table(spark, data_dir, "user_actions"), "action_id")


def _split_inbox_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return halves(read_table(spark, data_dir, "user_inbox"), "batch_id")


def _replay_log(
    spark: SparkSession, data_dir: str, start_job: Callable[[DataFrame], StreamingQuery]
) -> None:
    replay(start_job, _split_log_batches(spark, data_dir))


def scd2_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension with the streaming loader, using one batch of arrivals per poll."""
    log, polls = read_tables(spark, data_dir, "user_log", "polls")
    arrival_filters = [
        col("arrived_at") <= instant(poll.polled_at)
        for poll in collect_poll_schedule(polls)
    ]
    batches = [
        log.filter(current & ~previous)
        for previous, current in pairwise([lit(False), *arrival_filters])
    ]
    dimension = create_dimension(spark)
    create_if_absent(dimension, log)
    replay(lambda stream: start_loader(stream, dimension), batches)
    return dimension.read()


def scd2_live_run(
    spark: SparkSession, data_dir: str, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Run the polling loader on a copy of the dimension while another job ingests the inbox.

    The inbox is ingested in two batches, each waiting for a poll that has seen all earlier rows.
    The loader is then stopped, and loads any pending rows before it exits.
    """
    log, dimension = clone_log(spark, data_dir), clone_dimension(spark, data_dir)
    last_append_at = datetime.now(UTC)

    def ingest_batch(inbox: DataFrame) -> StreamingQuery:
        nonlocal last_append_at
        await_poll(loader, since=last_append_at)
        ingest_query = start_ingest(inbox, log, clock=lambda: FIXED_NOW)
        ingest_query.awaitTermination()
        last_append_at = datetime.now(UTC)
        return ingest_query

    with follow(
        user_log(spark, log.store.folder.root), dimension, poll_seconds
    ) as loader:
        replay(ingest_batch, _split_inbox_batches(spark, data_dir))
    return dimension.read()


def stream_ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid inbox batches to a new log as they arrive, and return the log."""
    log = ChangeLog(
        spark, new_shared_path(spark, "log"), USERS, f"record_no bigint, {LOG_SCHEMA}"
    )
    replay(
        lambda inbox: start_ingest(inbox, log), _split_inbox_batches(spark, data_dir)
    )
    return log.read().drop("arrived_at")


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row image for each user, maintained from the stream."""
    store = create_store(spark, "current")
    _replay_log(
        spark, data_dir, lambda log: aggregates.start_latest_images(log, store, USERS)
    )
    return aggregates.newest_images(store, USERS).read()


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log stream, dropping the duplicates caused by retried inserts."""
    store = create_store(spark, "clean")
    _replay_log(
        spark,
        data_dir,
        lambda log: aggregates.start_log_deduplication(log, store, USERS),
    )
    return store.read(aggregates.CLEAN_LOG)


def stream_log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate log volume over sliding windows of event time (the writer's timestamp)."""
    store = create_store(spark, "volume")
    _replay_log(spark, data_dir, lambda log: aggregates.start_window_totals(log, store))
    return aggregates.window_totals(store).read()


def stream_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert streamed full row images to insert and update events with before and after values."""
    store = create_store(spark, "feed")
    _replay_log(
        spark, data_dir, lambda log: histories.start_change_feed(log, store, USERS)
    )
    return store.read(histories.CHANGE_FEED)


def stream_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lossless history kept from the stream, in which late rows rewrite earlier versions."""
    store = create_store(spark, "history")
    _replay_log(
        spark, data_dir, lambda log: histories.start_full_history(log, store, USERS)
    )
    return histories.full_history_table(store).read().withColumnRenamed("id", "log_id")


def stream_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which a user was updated faster than polling could capture."""
    store = create_store(spark, "bursts")
    _replay_log(spark, data_dir, lambda log: histories.start_bursts(log, store))
    return histories.read_bursts(store)


def stream_action_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of the streamed actions per user version."""
    store = create_store(spark, "totals")
    dimension = read_table(spark, data_dir, "user_dim")
    replay(
        lambda stream: actions.start_version_totals(stream, dimension, store),
        _split_action_batches(spark, data_dir),
    )
    return actions.version_totals(store).read()


def stream_actions_after_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments, refunds and password resets made shortly after an account update."""
    store = create_store(spark, "flagged")
    replay(
        lambda action_stream, log: actions.start_action_flagging(
            action_stream, log, store
        ),
        _split_action_batches(spark, data_dir),
        _split_log_batches(spark, data_dir),
    )
    return actions.flagged_actions(store).read()
