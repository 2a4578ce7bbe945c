"""Queries that build or maintain a history outside the regular load cycle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimhistory.jobs import backfill, maintenance
from dimhistory.plans.common import (
    clone_dimension,
    create_dimension,
    create_store,
    stored,
)
from dimhistory.sources.keyed_table import KeyedTable
from dimhistory.sources.tables import read_table, read_tables
from dimhistory.users import IMAGE_COLUMNS, USERS
from dimhistory.versioning import bitemporal, merge, validity

EXTRACTED_AT = datetime(2026, 5, 25)

# Deduplicate an extract by keeping the most recently updated row; other columns are tiebreakers.
EXTRACT_DEDUP_ORDER = (
    "updated_at",
    "email",
    "first_name",
    "last_name",
    "birthday",
    "created_at",
)


def scd2_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension from the full log, with one version per change to tracked columns."""
    dimension = create_dimension(spark)
    backfill.rebuild(read_table(spark, data_dir, "user_log"), dimension)
    return dimension.read()


def scd2_merge_all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every pending change, not just the latest per user, into a copy of the dimension."""
    dimension = clone_dimension(spark, data_dir)
    backfill.catch_up(read_table(spark, data_dir, "user_log"), dimension)
    return dimension.read()


def scd2_splice_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history backfilled with the changes that the loader skipped."""
    log, dimension = read_tables(spark, data_dir, "user_log", "user_dim")
    return backfill.splice_late_rows(
        log, dimension, USERS, create_store(spark, "spliced")
    )


def scd2_extract_merge(
    spark: SparkSession, data_dir: str, extracted_at: datetime = EXTRACTED_AT
) -> DataFrame:
    """Merge a full extract into a copy of the dimension, closing the versions of missing users."""
    dimension = clone_dimension(spark, data_dir)
    extract = read_table(spark, data_dir, "user_extract")
    backfill.merge_extract(extract, dimension, extracted_at, EXTRACT_DEDUP_ORDER)
    return dimension.read()


def scd2_overwrite_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Type 1 birthday corrections to all of a user's versions in a copy of the dimension."""
    log = read_table(spark, data_dir, "user_log")
    return maintenance.overwrite_carried(
        log, clone_dimension(spark, data_dir), "birthday"
    )


def current_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a table of current users and return each row with its outcome."""
    log, dimension = read_tables(spark, data_dir, "user_log", "user_dim")
    target = KeyedTable(create_store(spark, "current"), "current_users", USERS.key)
    target.upsert(
        merge.get_current_versions(dimension, USERS).select(*IMAGE_COLUMNS, "ts_db")
    )
    outcomes = backfill.upsert_latest(log, target, USERS).select("user_id", "outcome")
    return target.read().join(outcomes, "user_id", "left").fillna({"outcome": "kept"})


def scd2_retrack_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history as if email were the only tracked column."""
    versions = read_table(spark, data_dir, "user_dim").dropna(subset="user_id")
    group_by = ["user_id", "email"]
    return stored(
        spark,
        "email_history",
        lambda: validity.merge_validity_intervals(versions, group_by),
    )


def bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row image's valid time and system time, so past reports can be reproduced."""
    return bitemporal.bitemporal_history(read_table(spark, data_dir, "user_log"), USERS)
