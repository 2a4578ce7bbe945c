"""Growth and version churn metrics for a dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from dimhistory.functions.logic import filled
from dimhistory.functions.times import (
    MICROS_PER_SECOND,
    day_of,
    micros_between,
    week_of,
)
from dimhistory.operators.folds import RowNumber
from dimhistory.operators.keyed import lookup_join
from dimhistory.operators.timeline import annotate
from dimhistory.users import TRACKED_COLUMNS
from dimhistory.versioning.validity import has_duration


def daily_version_counts(dim_df: DataFrame) -> DataFrame:
    """Count opened and closed versions and new users per day, with a running total of open versions."""
    versions_df = dim_df.filter(has_duration())
    keyed_df = versions_df.filter(filled("user_id"))
    first_seen_df = keyed_df.groupBy("user_id").agg(F.min("actual_from").alias("at"))

    def to_events(df: DataFrame, timestamp_col: str, event_type: str) -> DataFrame:
        return df.select(
            day_of(timestamp_col).alias("day"), lit(event_type).alias("event")
        )

    daily_df = (
        to_events(versions_df, "actual_from", "opened")
        .union(
            to_events(versions_df.filter(filled("actual_to")), "actual_to", "closed")
        )
        .union(to_events(first_seen_df, "at", "new_users"))
        .groupBy("day")
        .agg(
            *(
                count_if(col("event") == e).alias(e)
                for e in ("opened", "closed", "new_users")
            )
        )
    )
    # An unpartitioned window is safe here: there is one row per day regardless of dimension size.
    open_versions = F.sum(col("opened") - col("closed")).over(Window.orderBy("day"))
    return daily_df.withColumn("open_versions", open_versions)


def lifetime_stats(dim_df: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of closed version lifetimes, grouped by start week."""
    versions_df = dim_df.filter(has_duration()).select(
        week_of("actual_from").alias("week"),
        micros_between("actual_from", "actual_to").alias("lifetime"),
        "id",
    )
    # Sum as decimals to avoid overflow and keep the result independent of row order.
    total_micros = F.sum(col("lifetime").cast("decimal(20, 0)"))
    total_seconds = total_micros.cast("double") / MICROS_PER_SECOND
    weekly_df = versions_df.groupBy("week").agg(
        count_if(isnull("lifetime")).alias("still_open"),
        count("lifetime").alias("closed"),
        try_divide(total_seconds, count("lifetime")).alias("mean_seconds"),
    )

    def compute_decile(decile: int) -> Column:
        target_rank = expr(f"(closed * {decile} + 9) div 10")
        return (
            F.max(when(col("position") == target_rank, col("lifetime")))
            / MICROS_PER_SECOND
        )

    closed_df = versions_df.filter(filled("lifetime"))
    ranked_df = annotate(closed_df, ["week"], ["lifetime", "id"], position=RowNumber())
    quantiles_df = (
        lookup_join(ranked_df, weekly_df, ["week"], "inner")
        .groupBy("week")
        .agg(
            compute_decile(5).alias("median_seconds"),
            compute_decile(9).alias("p90_seconds"),
        )
    )
    return weekly_df.join(quantiles_df, "week", "left")


def most_changed(dim_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` users by version count, with their share of all dimension rows."""
    user_stats_df = (
        dim_df.filter(filled("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("versions"),
            count_distinct(struct(*TRACKED_COLUMNS)).alias("distinct_images"),
            F.min("actual_from").alias("first_from"),
            F.max("actual_from").alias("last_from"),
        )
    )
    sort_order = (desc("versions"), "user_id")
    return (
        user_stats_df.orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number()
            .over(Window.orderBy(*sort_order))
            .cast("bigint")
            .alias("position"),
            "*",
            (col("versions") / dim_df.agg(count("*")).scalar()).alias("share"),
        )
    )
