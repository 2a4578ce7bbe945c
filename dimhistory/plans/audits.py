"""Data quality audits of the inputs and the dimension, and reports on data loss during loading."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from dimhistory.analysis import audits, fates, log_quality, losses
from dimhistory.operators import constraints
from dimhistory.plans.common import read_log_dimension_and_watermark
from dimhistory.sources.tables import read_table, read_tables
from dimhistory.users import TRACKED_COLUMNS, USERS
from dimhistory.versioning.schedule import collect_poll_schedule


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and key constraint violations in the incoming and stored user tables."""
    keys_by_table = {
        "user_inbox": lower("id"),
        "user_extract": lower("user_id"),
        "user_log": col("id"),
        "user_dim": col("id"),
    }

    def check_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        results_df = constraints.check_constraints(
            df, USERS.required, keys_by_table[table_name]
        )
        return results_df.select(lit(table_name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(check_table, keys_by_table))


def load_backlog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watermark, the log backlog above it and what the next load cycle would do."""
    return audits.backlog_status(*read_tables(spark, data_dir, "user_log", "user_dim"))


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version that violates an SCD Type 2 integrity rule, along with the rule."""
    return audits.audit_integrity(read_table(spark, data_dir, "user_dim"))


def dimension_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile current user versions with the log up to the watermark to find missed changes."""
    return audits.reconcile_with_log(*read_log_dimension_and_watermark(spark, data_dir))


def log_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the polling loader stored each log row, and the reason if it did not."""
    log_df, polls_df = read_tables(spark, data_dir, "user_log", "polls")
    return fates.classify_load_outcomes(log_df, collect_poll_schedule(polls_df))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per day that arrive out of order, globally and within their own user."""
    return losses.late_rows_by_day(read_table(spark, data_dir, "user_log"))


def poll_interval_loss(
    spark: SparkSession,
    data_dir: str,
    intervals: Sequence[int] = (40, 120, 3600, 86_400),
) -> DataFrame:
    """Count the versions that would be lost at each polling interval, given in seconds."""
    return losses.loss_by_poll_interval(
        read_table(spark, data_dir, "user_log"), intervals
    )


def log_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows with the same user and timestamp, distinguishing retries from conflicts."""
    return log_quality.find_timestamp_ties(
        read_table(spark, data_dir, "user_log"), USERS
    )


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the key and tracked columns by week to detect declining source data quality."""
    log_df = read_table(spark, data_dir, "user_log")
    return log_quality.profile_columns(log_df, ["user_id", *TRACKED_COLUMNS])
