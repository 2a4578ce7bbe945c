"""Tables derived from a stream of user actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from dimhistory.analysis.facts import total_amount
from dimhistory.functions.logic import filled
from dimhistory.functions.times import day_of, is_in_dates, seconds, time_bucket
from dimhistory.operators.asof import as_of_join
from dimhistory.operators.keyed import selective_lookup_join
from dimhistory.operators.sizing import materialize_if_large
from dimhistory.sources.keyed_table import KeyedTable
from dimhistory.sources.store import Store
from dimhistory.streaming import deliveries
from dimhistory.streaming.aggregates import deduplicate_stream
from dimhistory.users import SENSITIVE_ACTIONS, USERS
from dimhistory.versioning.validity import join_versions_as_of, takeovers
from dimhistory.workspace import materialize, scratch_scope

# A sensitive action is flagged if it occurs within this many seconds after an account update.
ALERT_WINDOW_SECONDS = 600

_VERSION_TRANSITIONS = "takeovers"
_SEEN_EVENTS = "seen_events"


def version_totals(store: Store) -> KeyedTable:
    """Return the table of totals per ``version_id`` with actions, as of the last micro-batch."""
    return KeyedTable(store, "version_totals", ["version_id"])


def flagged_actions(store: Store) -> KeyedTable:
    """Return the table of flagged actions, each with the latest preceding account update."""
    return KeyedTable(store, "flagged_actions", ["action_id"])


def start_version_totals(
    actions: DataFrame, dimension: DataFrame, store: Store, every: int | None = None
) -> StreamingQuery:
    """Maintain ``version_totals``: the action count and total amount per user version.

    Actions are deduplicated, and those without a version are grouped under a null id. The dimension
    is snapshotted on the first start, so all totals refer to the same versions after a restart.
    """
    table = version_totals(store)
    if not store.has(_VERSION_TRANSITIONS):
        with scratch_scope(store.spark):
            store.replace(_VERSION_TRANSITIONS, takeovers(dimension, USERS.key, ["id"]))

    def upsert_totals(batch_df: DataFrame) -> None:
        new_actions = materialize(batch_df, store.spark)
        user_ids = new_actions.select("user_id").distinct()
        transitions = selective_lookup_join(
            store.read(_VERSION_TRANSITIONS), user_ids, USERS.key, "left_semi"
        )
        totals = _sum_partial_totals(
            join_versions_as_of(
                new_actions, transitions, USERS.key, "occurred_at"
            ).select(
                col("version.id").alias("version_id"),
                lit(1).alias("actions"),
                "amount_cents",
                col("occurred_at").alias("first_at"),
                col("occurred_at").alias("last_at"),
            )
        )
        if table.exists():
            keys = totals.select(col("version_id").alias("touched"))
            existing_df = table.read_near(totals)
            join_cond = col("version_id").eqNullSafe(col("touched"))
            totals = _sum_partial_totals(
                totals.union(existing_df.join(keys, join_cond, "left_semi"))
            )
        table.upsert(totals)

    return deliveries.start(
        deduplicate_stream(actions.drop("kind")), store, upsert_totals, every
    )


def _sum_partial_totals(partial_totals: DataFrame) -> DataFrame:
    totals = partial_totals.groupBy("version_id").agg(
        F.sum("actions").alias("actions"),
        total_amount(),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    return materialize(totals)


def start_action_flagging(
    actions: DataFrame, log: DataFrame, store: Store, every: int | None = None
) -> StreamingQuery:
    """Maintain ``flagged_actions``: sensitive actions that closely follow an account update.

    A stream-stream join would pair every action of a hot account with every nearby update, only to
    keep the latest. Instead, both streams are stored in time buckets the size of the alert window.
    Each micro-batch reruns an as-of join for the affected buckets, so either side may arrive first.
    Events are partitioned by day, and only the partitions around the batch's buckets are read.
    """
    is_sensitive = col("kind").isin(*SENSITIVE_ACTIONS)
    updates = log.select(col("id").alias("log_id"), "user_id", "ts_db", "email")
    event_ts = coalesce("occurred_at", "ts_db")
    events = (
        actions.filter(is_sensitive)
        .unionByName(updates, allowMissingColumns=True)
        .withColumn("slot", time_bucket(event_ts, ALERT_WINDOW_SECONDS))
        .filter(filled("user_id", "slot"))
    )

    def filter_by_time_bucket(
        df: DataFrame, reference_df: DataFrame, offset: int
    ) -> DataFrame:
        """Keep rows matching ``reference_df`` by user, in the same bucket or ``offset`` from it."""
        time_buckets = explode(array("slot", col("slot") + offset)).alias("slot")
        join_keys = reference_df.select("user_id", time_buckets).distinct()
        return selective_lookup_join(df, join_keys, ["user_id", "slot"], "left_semi")

    def flag_actions(batch_df: DataFrame) -> None:
        dated = batch_df.withColumn("day", day_of(event_ts))
        new_events = store.read_segments(
            [store.extend(_SEEN_EVENTS, dated, "day")], dated.schema
        )
        # New events can affect actions in the next bucket, and actions look back one for updates.
        day_bounds = array(
            *(day_of(event_ts + seconds(n * ALERT_WINDOW_SECONDS)) for n in (-2, 2))
        )
        days = (
            new_events.select(explode(day_bounds.cast("array<string>")))
            .distinct()
            .collect()
        )
        seen_events = store.read(_SEEN_EVENTS).filter(
            is_in_dates("day", (day for (day,) in days))
        )
        seen_actions = seen_events.filter(filled("action_id")).select(
            *actions.columns, "slot"
        )
        seen_updates = seen_events.filter(filled("log_id")).select(
            *updates.columns, "slot"
        )
        affected = materialize(
            filter_by_time_bucket(seen_actions, new_events, 1).distinct()
        )
        candidates = materialize_if_large(
            filter_by_time_bucket(seen_updates, affected, -1)
        )
        joined = as_of_join(
            affected, candidates, USERS.key, "occurred_at", "ts_db", "log_id", "last"
        )
        in_alert_window = col("occurred_at") <= col("last.ts_db") + seconds(
            ALERT_WINDOW_SECONDS
        )
        flagged = (
            joined.filter(in_alert_window)
            .select(*actions.columns, "last.*")
            .drop("slot")
        )
        flagged_actions(store).upsert(materialize(flagged))

    return deliveries.start(events, store, flag_actions, every)
