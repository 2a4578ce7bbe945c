"""Tables derived from streaming aggregations.

Each micro-batch is partially aggregated before the shuffle, and only the affected groups are
upserted. Their previous values come from the stored table or from Spark's on-disk state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    isnull,
    lit,
    max_by,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from dimhistory.functions.times import seconds
from dimhistory.operators.keyed import lookup_join
from dimhistory.sources.keyed_table import KeyedTable
from dimhistory.sources.store import Store
from dimhistory.spec import MIN_WATERMARK, DimensionSpec
from dimhistory.streaming import deliveries
from dimhistory.streaming.loader import POLL_SECONDS
from dimhistory.users import USERS
from dimhistory.versioning.staging import filter_above_watermark, filter_valid_rows
from dimhistory.workspace import materialize

CLEAN_LOG = "clean_log"


def newest_images(store: Store, spec: DimensionSpec) -> KeyedTable:
    """Return the table maintained by ``start_latest_images``."""
    return KeyedTable(store, "newest_images", spec.key)


def window_totals(store: Store) -> KeyedTable:
    """Return the table maintained by ``start_window_totals``."""
    return KeyedTable(store, "window_totals", ["window_start"])


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    A streaming ``dropDuplicates`` would send all duplicates of a row to one task, whereas an
    aggregation combines them before the shuffle. ``current_timestamp`` is the batch timestamp,
    which Spark reuses on retry, so a row is new if it has been seen with only one such timestamp.
    """
    timed_df = stream.withColumn("_delivered", current_timestamp())
    is_new = F.min("_delivered") == F.max("_delivered")
    return (
        timed_df.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def start_latest_images(
    log: DataFrame, store: Store, spec: DimensionSpec, every: int | None = None
) -> StreamingQuery:
    """Maintain ``newest_images``: each key's latest row and ``rows_seen``, in any arrival order."""
    table = newest_images(store, spec)
    input_cols = dict.fromkeys((*spec.payload_in(log.columns), *spec.tie_break, "id"))
    valid_df = (
        filter_valid_rows(log, spec)
        .select(*input_cols)
        .withColumnRenamed("id", "log_id")
    )
    values = struct(*(name for name in valid_df.columns if name not in spec.key))
    sort_key = struct(*("log_id" if name == "id" else name for name in spec.order))

    def aggregate_latest(images: DataFrame) -> DataFrame:
        latest = max_by(values, sort_key)
        count = F.sum("rows_seen")
        per_key = images.groupBy(*spec.key).agg(
            latest.alias("newest"), count.alias("rows_seen")
        )
        return materialize(per_key.select(*spec.key, "newest.*", "rows_seen"))

    def upsert_latest(batch_df: DataFrame) -> None:
        images = aggregate_latest(batch_df.withColumn("rows_seen", lit(1)))
        if table.exists():
            existing_df = lookup_join(
                table.read_near(images), images, spec.key, "left_semi"
            )
            images = aggregate_latest(images.union(existing_df))
        table.upsert(images)

    return deliveries.start(valid_df, store, upsert_latest, every)


def start_log_deduplication(
    log: DataFrame, store: Store, spec: DimensionSpec, every: int | None = None
) -> StreamingQuery:
    """Maintain ``CLEAN_LOG``: the log's payload without duplicates from retried inserts."""
    deduplicated_df = deduplicate_stream(log.select(*spec.payload_in(log.columns)))
    return deliveries.start(
        deduplicated_df, store, lambda df: store.extend(CLEAN_LOG, df), every
    )


def start_window_totals(
    log: DataFrame, store: Store, every: int | None = None
) -> StreamingQuery:
    """Maintain ``window_totals``: traffic per one-hour ``ts_db`` window, sliding by 15 minutes.

    A row counts as slow if its arrival latency exceeds the loader's polling interval.
    """
    is_slow = col("arrived_at") > col("ts_db") + seconds(POLL_SECONDS)
    aggregates = {
        "log_rows": F.count("*"),
        "keyless_rows": count_if(isnull("user_id")),
        "slow_rows": count_if(is_slow),
        "last_arrival": F.max("arrived_at"),
    }
    windowed_df = (
        filter_above_watermark(log, MIN_WATERMARK, USERS)
        .groupBy(window("ts_db", "1 hour", "15 minutes"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .selectExpr(
            "window.start AS window_start", "window.end AS window_end", *aggregates
        )
    )
    table = window_totals(store)
    return deliveries.start(
        windowed_df,
        store,
        lambda batch_df: table.upsert(materialize(batch_df, store.spark)),
        every,
    )
