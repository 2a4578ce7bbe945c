"""SCD Type 2 integrity checks and reconciliation of a dimension against its change log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from dimhistory.functions.logic import differs_from, filled
from dimhistory.functions.times import coalesce_open_end, instant
from dimhistory.operators.folds import Lag
from dimhistory.operators.keyed import latest_per_key, lookup_join
from dimhistory.operators.timeline import annotate
from dimhistory.users import TRACKED_COLUMNS, USERS
from dimhistory.versioning.merge import get_current_versions
from dimhistory.versioning.staging import watermark_expr, filter_valid_rows
from dimhistory.versioning.validity import VERSION_ORDER


def _rule_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return df.select("id", "user_id", explode(violated_rules).alias("rule")).dropna(
        subset="rule"
    )


def audit_integrity(dim_df: DataFrame) -> DataFrame:
    """Return one row per version and violated ``rule``, or no rows if the dimension is valid."""
    start = col("actual_from")
    end = col("actual_to")
    is_current = col("is_actual")
    row_rules = {
        "flag": ~is_current.eqNullSafe(end.isNull()),
        "start": ~filled("actual_from", "ts_db") | (start != col("ts_db")),
        "empty_interval": end <= start,
        "null_user": isnull("user_id"),
    }

    keyed_df = dim_df.filter(filled("user_id"))
    invalid_counts_df = (
        keyed_df.groupBy("user_id")
        .agg(count_if(is_current).alias("currents"), F.max("id").alias("last_id"))
        .filter(col("currents") != 1)
    )
    current_count_rules = {
        "many_current": is_current & (col("currents") > 1),
        "no_current": (col("currents") == 0) & (col("id") == col("last_id")),
    }

    with_previous_df = annotate(
        keyed_df.filter(start.isNotNull()),
        USERS.key,
        VERSION_ORDER,
        before=Lag(struct("actual_to", *TRACKED_COLUMNS)),
    ).filter(filled("before"))
    adjacency_rules = {
        "gap": col("before.actual_to") < start,
        "overlap": coalesce_open_end("before.actual_to") > start,
        "no_change": ~differs_from("before", TRACKED_COLUMNS),
    }
    with_counts_df = lookup_join(
        dim_df.select("id", "user_id", "is_actual"),
        invalid_counts_df,
        USERS.key,
        "inner",
    )
    return (
        _rule_violations(dim_df, row_rules)
        .union(_rule_violations(with_counts_df, current_count_rules))
        .union(_rule_violations(with_previous_df, adjacency_rules))
    )


def reconcile_with_log(
    log_df: DataFrame, dim_df: DataFrame, watermark: datetime
) -> DataFrame:
    """Compare each user's current version with their latest log row at or below the watermark.

    The ``stale`` status identifies late-arriving changes that the loader missed.
    """
    compare_cols = ("id", *TRACKED_COLUMNS, "birthday", "ts_db")
    eligible_df = filter_valid_rows(log_df, USERS).filter(
        col("ts_db") <= instant(watermark)
    )
    expected_df = latest_per_key(
        eligible_df.select("user_id", *compare_cols), USERS.key, USERS.order
    )
    current_df = get_current_versions(
        dim_df.select("user_id", *compare_cols, "is_actual"), USERS
    )
    status = (
        when(isnull("id"), "not_in_log")
        .when(isnull("stored"), "not_current")
        .when(col("stored.ts_db") > col("ts_db"), "dimension_newer")
        .when(differs_from("stored", TRACKED_COLUMNS), "stale")
        .when(differs_from("stored", ["birthday"]), "birthday_drift")
        .otherwise("match")
    )
    stored_df = current_df.select("user_id", struct(*compare_cols).alias("stored"))
    joined_df = expected_df.join(stored_df, "user_id", "full")
    return joined_df.select(
        "user_id",
        col("id").alias("log_id"),
        col("stored.id").alias("version_id"),
        status.alias("status"),
    )


def backlog_status(log_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Return a single row with the watermark, backlog metrics and the next cycle's load mode."""
    watermark, row_count, current_count = dim_df.agg(
        watermark_expr(USERS), count("*"), count_if("is_actual")
    ).first()
    timestamp = col("ts_db")
    is_pending = timestamp > instant(watermark)
    next_mode = when(
        bool_or(is_pending), "incremental" if row_count else "full"
    ).otherwise("skip")
    return log_df.agg(
        instant(watermark).alias("mark"),
        lit(row_count).cast("bigint").alias("dimension_rows"),
        lit(current_count).cast("bigint").alias("current_rows"),
        count("*").alias("log_rows"),
        count_if(is_pending).alias("pending_rows"),
        count_distinct(when(is_pending, struct("user_id"))).alias("staged_rows"),
        F.min(when(is_pending, timestamp)).alias("oldest_pending"),
        F.max(when(is_pending, timestamp)).alias("newest_pending"),
        count_if(timestamp.isNull()).alias("unstamped_rows"),
        next_mode.alias("next_mode"),
    )
