"""Approximate change log statistics from fixed-size sketches, for sizing and tuning loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    stack,
)

from dimhistory.functions.logic import filled
from dimhistory.functions.times import day_of, micros_between, week_of
from dimhistory.operators.bloom import BloomFilter
from dimhistory.spec import MIN_WATERMARK
from dimhistory.users import USERS
from dimhistory.versioning.staging import filter_above_watermark, filter_valid_rows

# 2**14 registers take 16 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}


def daily_user_sketches(log_df: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of user ids per arrival day."""
    return (
        log_df.filter(filled("user_id"))
        .groupBy(day_of("arrived_at").alias("day"))
        .agg(
            count("*").alias("log_rows"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_users(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct user counts by merging the daily sketches."""
    periods = stack(
        lit(3), lit("day"), "day", lit("week"), week_of("day"), lit("all"), lit(None)
    ).alias("grain", "period")
    return (
        sketches_df.select("*", periods)
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("day")).alias("period_start"),
            F.sum("log_rows").alias("log_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
        .drop("period")
    )


def arrival_lag(log_df: DataFrame) -> DataFrame:
    """Compute the min, max and quantiles of ingestion lag in microseconds, per arrival day."""
    lag = micros_between("ts_db", "arrived_at")
    quantiles = percentile_approx(lag, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        filter_above_watermark(log_df, MIN_WATERMARK, USERS)
        .groupBy(day_of("arrived_at").alias("day"))
        .agg(
            count("*").alias("log_rows"),
            F.min(lag).alias("min_lag"),
            F.max(lag).alias("max_lag"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_values(
    log_df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find non-null values in string columns whose relative frequency exceeds ``min_support``.

    Values below half that frequency are never reported. A frequent-items sketch with 16 counters per
    possible heavy hitter has an error below ``min_support / 4`` for any row order, so a cutoff at
    ``0.75 * min_support`` satisfies both bounds.
    """
    top_k = int(2 / min_support)
    map_args = [
        expr
        for name in columns
        for expr in (lit(name), F.expr(f"approx_top_k(`{name}`, {top_k}, {8 * top_k})"))
    ]
    return (
        log_df.agg(count("*").alias("rows"), create_map(*map_args).alias("tops"))
        .select("rows", explode("tops").alias("column_name", "top"))
        .select("rows", "column_name", inline("top").alias("value", "estimated_rows"))
        .filter(
            filled("value") & (col("estimated_rows") > 0.75 * min_support * col("rows"))
        )
        .drop("rows")
    )


def flag_pending_users(
    log_df: DataFrame, watermark: datetime, known_users: BloomFilter
) -> DataFrame:
    """Count rows above the watermark per user, flagging users that may already be in the dimension."""
    pending_df = filter_valid_rows(log_df, USERS, above=watermark)
    pending_users_df = pending_df.groupBy("user_id").agg(
        count("*").alias("pending_rows")
    )
    return known_users.probe(pending_users_df, "maybe_known")
