"""Measure the data lost by a loader that polls with a single high-water mark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from dimhistory.functions.logic import differs_from, is_true
from dimhistory.functions.times import (
    MICROS_PER_SECOND,
    day_of,
    epoch_micros,
    micros_between,
    descending_time_key,
)
from dimhistory.operators.folds import Lead, LastBefore, MaxBefore
from dimhistory.operators.keyed import lookup_join
from dimhistory.operators.timeline import Timeline, annotate
from dimhistory.spec import MIN_WATERMARK
from dimhistory.users import TRACKED_COLUMNS, USERS
from dimhistory.versioning.staging import filter_above_watermark, filter_valid_rows

_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def late_rows_by_day(log: DataFrame) -> DataFrame:
    """Count late-arriving rows per arrival day.

    A row is late if its timestamp is at or before that of a row that arrived earlier.
    ``behind_global`` counts the rows at risk with a global watermark, and ``behind_own_user``
    those still at risk with a per-user watermark.
    """
    rows = filter_above_watermark(log, MIN_WATERMARK, USERS).select(
        "id", "user_id", "ts_db", "arrived_at", day_of("arrived_at").alias("day")
    )
    # One row per calendar day, so neither this window nor the join grows with data volume.
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily_watermarks = (
        rows.groupBy("day")
        .agg(F.max("ts_db").alias("newest"))
        .select(
            "day", F.max("newest").over(prior_days_window).alias("front_at_midnight")
        )
    )
    lag_micros = micros_between("ts_db", greatest("front", "front_at_midnight"))
    global_stats = (
        lookup_join(
            _with_prior_max_timestamp(rows, "day"), daily_watermarks, ["day"], "inner"
        )
        .groupBy("day")
        .agg(
            count("*").alias("log_rows"),
            count_if(lag_micros >= 0).alias("behind_global"),
            count_if(lag_micros > _MICROS_PER_HOUR).alias("behind_over_hour"),
            F.max(when(lag_micros >= 0, lag_micros)).alias("max_behind_micros"),
        )
    )
    per_user_stats = (
        _with_prior_max_timestamp(rows.dropna(subset="user_id"), "user_id")
        .groupBy("day")
        .agg(count_if(col("front") >= col("ts_db")).alias("behind_own_user"))
    )
    return global_stats.join(per_user_stats, "day", "left").select(
        "day",
        "log_rows",
        "behind_global",
        "behind_over_hour",
        coalesce("behind_own_user", lit(0)).alias("behind_own_user"),
        "max_behind_micros",
    )


def _with_prior_max_timestamp(df: DataFrame, partition_col: str) -> DataFrame:
    """Add ``front``: the max timestamp of the partition's rows that arrived strictly earlier.

    The value is exact whenever it is at or after the row's own timestamp. Rows with the same
    arrival time are sorted by ascending timestamp, so they can only mask a maximum below it.
    """
    arrival_key = descending_time_key("arrived_at").alias("waited")
    prior_max = MaxBefore(struct("ts_db", arrival_key))
    annotated = annotate(
        df, [partition_col], ["arrived_at", "ts_db", "id"], leader=prior_max
    )
    arrived_earlier = col("leader.waited") > arrival_key
    return annotated.withColumn("front", when(arrived_earlier, col("leader.ts_db")))


def loss_by_poll_interval(log: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Count the staged rows and lost versions for each poll interval, given in seconds.

    All intervals are measured in the same pass over each user's rows.
    """
    rows = filter_valid_rows(log, USERS).withColumn("at", epoch_micros("ts_db"))
    timeline = Timeline(rows, USERS.key, ["at", "id"])
    rows = timeline.annotate(timeline.sliced(rows), next_at=Lead("at"))

    def is_staged(micros: int) -> Column:
        bucket_end = col("at") - pmod("at", lit(micros)) + micros
        return ~is_true(col("next_at") < bucket_end)

    # One-microsecond buckets drop only timestamp ties, so they serve as the baseline.
    bucket_sizes = [1, *(interval * MICROS_PER_SECOND for interval in intervals)]
    rows = timeline.annotate(
        rows,
        **{
            f"before_{n}": LastBefore(when(is_staged(n), struct(*TRACKED_COLUMNS)))
            for n in bucket_sizes
        },
    )

    def count_versions(micros: int) -> Column:
        prev_col = f"before_{micros}"
        return count_if(
            is_staged(micros)
            & (isnull(prev_col) | differs_from(prev_col, TRACKED_COLUMNS))
        )

    results = [
        struct(
            lit(interval).cast("bigint").alias("interval_seconds"),
            count_if(is_staged(micros)).alias("staged_rows"),
            count_versions(micros).alias("versions"),
            (count_versions(1) - count_versions(micros)).alias("lost_versions"),
        )
        for interval, micros in zip(intervals, bucket_sizes[1:])
    ]
    return rows.agg(array(*results).alias("results")).select(inline("results"))
