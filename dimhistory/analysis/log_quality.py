"""Data profiling and quality checks for a change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    octet_length,
    struct,
    when,
)

from dimhistory.functions.logic import filled
from dimhistory.functions.times import week_of
from dimhistory.operators.keyed import lookup_join
from dimhistory.operators.sizing import materialize_if_large
from dimhistory.spec import DimensionSpec


def find_timestamp_ties(log_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row per key and timestamp shared by multiple log rows.

    ``kind`` is ``conflict`` if the tie-breaker determines which tracked values are loaded,
    ``carried_only`` if only carried columns differ, and ``retry`` if the attributes are identical.
    """
    group_cols = (*spec.key, spec.sequence)
    keyed_df = log_df.filter(filled(*group_cols))
    # Ties are rare, so find them by key and timestamp before shuffling any string columns.
    ties_df = keyed_df.groupBy(*group_cols).count().filter("count > 1").drop("count")
    variant_count = count_distinct(struct(*spec.tracked))
    carried_values = struct(*spec.carried)
    tie_type = (
        when(variant_count > 1, "conflict")
        .when(F.min(carried_values) != F.max(carried_values), "carried_only")
        .otherwise("retry")
    )
    return (
        lookup_join(keyed_df, materialize_if_large(ties_df), group_cols, "left_semi")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("tied_rows"),
            variant_count.alias("variants"),
            F.max("id").alias("winner_id"),
            tie_type.alias("kind"),
        )
    )


def profile_columns(log_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing and suspect values per arrival week and string column."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    value_counts_df = (
        log_df.select(week_of("arrived_at").alias("week"), *columns)
        .unpivot("week", list(columns), "column_name", "value")
        .groupBy("week", "column_name", "value")
        .count()
    )
    return value_counts_df.groupBy("week", "column_name").agg(
        F.sum("count").alias("log_rows"),
        count_rows_where(value.isNull()).alias("nulls"),
        count_rows_where(value == "").alias("empties"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias("padded"),
        count_rows_where(octet_length(value) > length(value)).alias("non_ascii"),
        count(value).alias("distinct_values"),
        F.max(length(value)).cast("bigint").alias("max_length"),
    )


def daily_partition_stats(partitioned_log_df: DataFrame) -> DataFrame:
    """Compute summary statistics for each partition of a log partitioned by day."""
    return partitioned_log_df.groupBy("day").agg(
        count("*").alias("log_rows"),
        count_distinct("user_id").alias("users"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("ts_db").alias("min_ts"),
        F.max("ts_db").alias("max_ts"),
    )
