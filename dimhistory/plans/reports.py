"""Reports on the dimension: point-in-time snapshots, changes and churn."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimhistory.analysis import changes, churn
from dimhistory.plans.common import stored
from dimhistory.sources.tables import read_table
from dimhistory.users import USERS
from dimhistory.versioning.validity import get_versions_as_of

REPORTING_DATES = (datetime(2026, 4, 1), datetime(2026, 5, 1), datetime(2026, 5, 15))


def users_as_of(
    spark: SparkSession, data_dir: str, timestamps: Sequence[datetime] = REPORTING_DATES
) -> DataFrame:
    """Return the version of each user that was valid at each of the timestamps."""
    attributes = ("first_name", "last_name", "birthday", "email")
    dimension = read_table(spark, data_dir, "user_dim")
    versions = dimension.select(
        "id", "user_id", *attributes, "actual_from", "actual_to"
    )
    snapshots = get_versions_as_of(versions, USERS.key, timestamps)
    return snapshots.select(
        "as_of", "user_id", col("id").alias("version_id"), *attributes
    )


def dimension_diff(
    spark: SparkSession,
    data_dir: str,
    old_as_of: datetime = REPORTING_DATES[-2],
    new_as_of: datetime = REPORTING_DATES[-1],
) -> DataFrame:
    """Return the net changes between two user snapshots, for syncing a downstream copy."""
    return changes.diff_snapshots(
        read_table(spark, data_dir, "user_dim"), old_as_of, new_as_of
    )


def current_with_previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of current users with the previous value of each tracked column."""
    dimension = read_table(spark, data_dir, "user_dim")
    return stored(
        spark, "current_with_previous", lambda: changes.current_with_previous(dimension)
    )


def field_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with one row per changed field."""
    return changes.field_changes(read_table(spark, data_dir, "user_dim"))


def value_reversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that revert to earlier values, a sign of updates based on stale reads."""
    return changes.find_reversions(read_table(spark, data_dir, "user_dim"))


def email_domain_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition matrix between email domains."""
    return changes.domain_transitions(read_table(spark, data_dir, "user_dim"))


def daily_dimension_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions opened, versions closed, new users and total open versions per day."""
    return churn.daily_version_counts(read_table(spark, data_dir, "user_dim"))


def version_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute version lifetime statistics, grouped by the week in which each version opened."""
    return churn.lifetime_stats(read_table(spark, data_dir, "user_dim"))


def most_changed_users(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the ``top`` users with the most versions in the dimension."""
    return churn.most_changed(read_table(spark, data_dir, "user_dim"), top)
