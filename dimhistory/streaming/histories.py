"""Tables derived from the ordered sequence of rows for each key.

Per-key stateful operators would send all of a hot key's batch rows and state to a single task.
These jobs keep their state in stored tables instead. Each micro-batch reads the state it can
affect, recomputes it with the batch operators and upserts the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from dimhistory.functions.logic import differs_from
from dimhistory.functions.times import day_of, coalesce_open_end, seconds
from dimhistory.operators.folds import MaxBefore
from dimhistory.operators.intervals import label_islands
from dimhistory.operators.keyed import (
    latest_per_key,
    lookup_join,
    selective_lookup_join,
)
from dimhistory.operators.sizing import materialize_if_large
from dimhistory.operators.timeline import annotate
from dimhistory.sources.keyed_table import KeyedTable
from dimhistory.sources.store import Store
from dimhistory.spec import DimensionSpec
from dimhistory.streaming import deliveries
from dimhistory.users import USERS
from dimhistory.versioning.history import build_log_versions
from dimhistory.versioning.staging import filter_valid_rows
from dimhistory.workspace import materialize, materialize_with_metrics

CHANGE_FEED = "change_feed"

# A user's rows are sessionized with this gap. A session with enough rows is a burst.
BURST_GAP_SECONDS = 120
BURST_MIN_ROWS = 3

_SEEN_ROWS = "seen_rows"


def full_history_table(store: Store, spec: DimensionSpec = USERS) -> KeyedTable:
    """Return the table of versions, each keyed by the ``id`` of the log row that created it."""
    return KeyedTable(store, "history", ["id"], bucket_by=spec.key)


def _sessions_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "runs", ["user_id", "first_ts"], bucket_by=USERS.key)


def _is_burst() -> Column:
    return col("log_rows") >= BURST_MIN_ROWS


def read_bursts(store: Store) -> DataFrame:
    """Return the sessions with enough rows to be a burst, including those that may still grow."""
    return _sessions_table(store).read().filter(_is_burst())


def _join_per_key(
    df: DataFrame, lookup_df: DataFrame, key: tuple[str, ...], condition: Column
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, and filter on ``condition``."""
    return selective_lookup_join(df, lookup_df, key).filter(condition)


def start_change_feed(
    log: DataFrame,
    store: Store,
    spec: DimensionSpec,
    arrival_col: str = "arrived_at",
    every: int | None = None,
) -> StreamingQuery:
    """Maintain ``CHANGE_FEED``: insert and update events with the old and new tracked values.

    Micro-batches must be in arrival order. A row that is not newer than all previously received
    rows for its key is stale and emits nothing.
    """
    latest = KeyedTable(store, "newest", spec.key)
    sort_key = struct(*spec.order, *spec.tracked)

    def emit_changes(batch_df: DataFrame) -> None:
        df = batch_df.withColumn("_delivered", lit(True))
        if latest.exists():
            keys = batch_df.select(*spec.key).distinct()
            existing_df = lookup_join(
                latest.read_near(batch_df), keys, spec.key, "left_semi"
            )
            previous_df = existing_df.withColumn("_delivered", lit(False))
            df = materialize_if_large(df.unionByName(previous_df))
        ranked = annotate(
            df, spec.key, ["_delivered", arrival_col, "id"], _old=MaxBefore(sort_key)
        )
        is_first = isnull("_old")
        is_change = is_first | (
            (sort_key > col("_old")) & differs_from("_old", spec.tracked)
        )
        events = ranked.filter(col("_delivered") & is_change).select(
            col("id").alias("log_id"),
            *spec.key,
            spec.sequence,
            when(is_first, "insert").otherwise("update").alias("change"),
            *spec.tracked,
            *(col(f"_old.{name}").alias(f"old_{name}") for name in spec.tracked),
        )
        store.extend(CHANGE_FEED, events)
        latest.upsert(
            materialize(latest_per_key(df.drop("_delivered"), spec.key, spec.order))
        )

    cols = dict.fromkeys(("id", *spec.key, *spec.order, *spec.tracked, arrival_col))
    return deliveries.start(
        filter_valid_rows(log, spec).select(*cols), store, emit_changes, every
    )


def start_full_history(
    log: DataFrame, store: Store, spec: DimensionSpec, every: int | None = None
) -> StreamingQuery:
    """Maintain ``full_history_table``, rewriting earlier versions when late rows arrive.

    No-op rows are stored too, since a late row before them can turn them into real changes. Each
    key is recomputed from its earliest timestamp in the micro-batch. The stored rows are
    partitioned by day, and partitions before the batch's earliest timestamp are pruned.
    """
    history = full_history_table(store, spec)
    ts = col(spec.sequence)

    def read_affected_rows(batch_df: DataFrame) -> DataFrame:
        """Return the stored rows and versions from each key's earliest batch timestamp onward.

        The version that started before that timestamp supplies the prior values. The other versions
        are marked ``_outdated``, and the rows that created them are among the stored rows.
        """
        since = col("_since")
        earliest, metrics = materialize_with_metrics(
            batch_df.groupBy(*spec.key).agg(F.min(ts).alias("_since")),
            day=day_of(F.min(since)).cast("string"),
        )
        existing_df = history.read_near(earliest)
        versions = _join_per_key(
            existing_df, earliest, spec.key, coalesce_open_end("actual_to") >= since
        )
        recent_rows = store.read(_SEEN_ROWS).filter(
            col("_day") >= day_of(lit(metrics["day"]))
        )
        later_rows = _join_per_key(
            recent_rows.drop("_day"), earliest, spec.key, ts >= since
        )
        return versions.select(
            *batch_df.columns, (ts >= since).alias("_outdated")
        ).union(later_rows.select(*batch_df.columns, lit(False)))

    def upsert_history(batch_df: DataFrame) -> None:
        if history.exists():
            affected_df = materialize(read_affected_rows(batch_df))
            replay_df = batch_df.union(
                affected_df.filter("NOT _outdated").drop("_outdated")
            )
            versions = materialize(build_log_versions(replay_df, spec))
            history.upsert(versions, removed=affected_df.filter("_outdated"))
        else:
            history.upsert(build_log_versions(batch_df, spec))
        store.extend(
            _SEEN_ROWS, batch_df.withColumn("_day", day_of(ts)), partition_by="_day"
        )

    cols = dict.fromkeys(("id", *spec.payload_in(log.columns), *spec.tie_break))
    return deliveries.start(
        filter_valid_rows(log, spec).select(*cols), store, upsert_history, every
    )


def start_bursts(
    log: DataFrame, store: Store, every: int | None = None
) -> StreamingQuery:
    """Maintain the table behind ``read_bursts``: rapid successive updates to the same user.

    Every session, however short, is stored as one partial aggregate per email. A new row starts as
    its own session, and sessions within the gap of each other are merged by combining their partial
    aggregates. Session totals are stored only for bursts.
    """
    sessions = _sessions_table(store)
    partials = KeyedTable(store, "shares", [*sessions.key, "email"], sessions.bucket_by)
    gap_end = col("last_ts") + seconds(BURST_GAP_SECONDS)
    aggs = (F.max("last_ts").alias("last_ts"), F.sum("log_rows").alias("log_rows"))

    def merge_sessions(batch_df: DataFrame) -> None:
        intervals, outdated_df = batch_df, None
        if partials.exists():
            earliest = batch_df.groupBy("user_id").agg(
                F.min("first_ts").alias("_since")
            )
            existing_df = partials.read_near(batch_df)
            affected_df = _join_per_key(
                existing_df, earliest, USERS.key, gap_end > col("_since")
            )
            outdated_df = materialize(affected_df.drop("_since"))
            intervals = batch_df.unionByName(outdated_df)
        merged = materialize(
            label_islands(
                intervals, USERS.key, "first_ts", gap_end, ["id"], touching=False
            )
            .groupBy("user_id", col("island").alias("first_ts"), "email")
            .agg(F.min("id").alias("id"), *aggs)
        )
        email_count = count("email").alias("emails")
        # A single-row session is not a burst, and its one partial already has the right end time.
        totals = materialize(
            merged.groupBy(*sessions.key).agg(*aggs, email_count).filter("log_rows > 1")
        )
        # Unaffected sessions end before that user's merged sessions start, so keys cannot conflict.
        sessions.upsert(
            totals.filter(_is_burst()), removed=outdated_df, may_clash=False
        )
        # Extend each partial to its session's end, so a new row matches all of them or none.
        session_ends = totals.select(*sessions.key, col("last_ts").alias("_end"))
        extended = lookup_join(merged, session_ends, sessions.key)
        extended = extended.withColumn("last_ts", coalesce("_end", "last_ts")).drop(
            "_end"
        )
        if partials.exists():
            extended = materialize(extended)
        partials.upsert(extended, removed=outdated_df, may_clash=False)

    single_row_sessions = filter_valid_rows(log, USERS).select(
        "id",
        "user_id",
        "email",
        col("ts_db").alias("first_ts"),
        col("ts_db").alias("last_ts"),
        lit(1).cast("bigint").alias("log_rows"),
    )
    return deliveries.start(single_row_sessions, store, merge_sessions, every)
