"""Point-in-time joins between user actions and dimension versions."""

from pyspark.sql import DataFrame, SparkSession

from dimhistory.analysis import facts
from dimhistory.plans.common import (
    clone_dimension,
    read_log_dimension_and_watermark,
    stored,
)
from dimhistory.sources.side_tables import PLACEHOLDERS
from dimhistory.sources.tables import read_table, read_tables


def action_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table of actions with the id and attributes of the matching user version."""
    actions, dimension = read_tables(spark, data_dir, "user_actions", "user_dim")
    return stored(
        spark,
        "keyed_actions",
        lambda: facts.join_actions_to_versions(actions, dimension),
    )


def actions_by_domain_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate action counts and amounts by email domain, both at event time and currently."""
    return facts.activity_by_domain(
        *read_tables(spark, data_dir, "user_actions", "user_dim")
    )


def restate_actions_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions whose surrogate key must be reassigned after the next load cycle."""
    actions = read_table(spark, data_dir, "user_actions")
    return facts.actions_to_restate(
        actions, *read_log_dimension_and_watermark(spark, data_dir)
    )


def infer_missing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create inferred members for users who have actions but no dimension row.

    The placeholders are written to a side table of a copy of the dimension.
    """
    actions, log = read_tables(spark, data_dir, "user_actions", "user_log")
    dimension = clone_dimension(spark, data_dir)
    missing_users = facts.missing_users(
        actions, log, dimension.read(), dimension.state().mark
    )
    return dimension.store.replace(PLACEHOLDERS, missing_users)


def temporal_join_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect each user's version intervals with the intervals of their latest action kind."""
    return facts.join_versions_to_action_intervals(
        *read_tables(spark, data_dir, "user_dim", "user_actions")
    )
