"""Temporal joins of user actions to dimension versions. Actions sharing an id are exact duplicates."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from dimhistory.functions.logic import filled
from dimhistory.functions.text import email_domain
from dimhistory.functions.times import coalesce_open_end, instant, just_before
from dimhistory.operators.asof import as_of_join
from dimhistory.operators.folds import RowNumber
from dimhistory.operators.intervals import explode_range
from dimhistory.operators.keyed import lookup_join, selective_lookup_join
from dimhistory.operators.sizing import materialize_if_large
from dimhistory.operators.timeline import Timeline
from dimhistory.users import USERS
from dimhistory.versioning import merge
from dimhistory.versioning.history import chain_versions
from dimhistory.versioning.staging import stage_batch
from dimhistory.versioning.validity import join_versions_as_of, has_duration, takeovers
from dimhistory.workspace import materialize


def total_amount() -> Column:
    """Return an aggregate expression that sums ``amount_cents``, treating nulls as 0."""
    return coalesce(F.sum("amount_cents"), lit(0)).alias("amount_cents")


def join_actions_to_versions(actions_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Join deduplicated actions to the version valid at event time and add a match ``status``."""
    changes_df = takeovers(dim_df, USERS.key, ["id", *USERS.tracked])
    # A null sentinel row that sorts first identifies each known user, avoiding a second join.
    with_sentinels_df = changes_df.unionByName(
        dim_df.select("user_id").distinct(), allowMissingColumns=True
    )
    joined_df = join_versions_as_of(
        actions_df.distinct(), with_sentinels_df, USERS.key, "occurred_at"
    )
    status = (
        when(~filled("user_id", "occurred_at"), "unusable")
        .when(~col("key_seen"), "unknown_user")
        .when(isnull("version"), "uncovered")
        .otherwise("matched")
    )
    return joined_df.select(
        *actions_df.columns,
        col("version.id").alias("version_id"),
        *(f"version.{name}" for name in USERS.tracked),
        status.alias("status"),
    )


def activity_by_domain(actions_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Aggregate actions and amounts by event-time (``then``) and current (``now``) email domain."""
    deduped_df = materialize_if_large(actions_df.drop("kind").distinct())
    changes_df = takeovers(dim_df, USERS.key, ["email"])
    as_was_df = join_versions_as_of(deduped_df, changes_df, USERS.key, "occurred_at")
    current_df = merge.get_current_versions(
        dim_df.select("id", "user_id", "email", "is_actual"), USERS
    )
    user_totals_df = deduped_df.groupBy("user_id").agg(
        count("*").alias("actions"), total_amount()
    )
    as_is_df = user_totals_df.join(current_df, "user_id", "left")
    return (
        as_is_df.select(lit("now").alias("basis"), "email", "actions", "amount_cents")
        .union(as_was_df.select(lit("then"), "version.email", lit(1), "amount_cents"))
        .groupBy(
            "basis", coalesce(email_domain("email"), lit("(unknown)")).alias("domain")
        )
        .agg(F.sum("actions").alias("actions"), total_amount())
    )


def actions_to_restate(
    actions_df: DataFrame, log_df: DataFrame, dim_df: DataFrame, watermark: datetime
) -> DataFrame:
    """Find actions whose event time falls within a version that the next load cycle will create."""
    spec = replace(USERS, carried=())
    staged_df = stage_batch(log_df.filter(filled("user_id")), watermark, spec)
    pending_df = materialize(
        merge.detect_changes(dim_df, staged_df, spec)
        .filter(col("status").isin("new", "changed"))
        .select(
            "user_id", col("ts_db").alias("new_from"), col("email").alias("new_email")
        )
    )
    affected_df = (
        selective_lookup_join(
            actions_df.select("action_id", "user_id", "occurred_at"),
            pending_df,
            USERS.key,
        )
        .filter(col("occurred_at") >= col("new_from"))
        .distinct()
    )
    intervals_df = dim_df.select("id", "user_id", "email", "actual_from", "actual_to")
    # Affected actions occur after the watermark, so versions that expired by then cannot match.
    unexpired_df = intervals_df.filter(
        coalesce_open_end("actual_to") > instant(watermark)
    )
    versions_df = materialize_if_large(
        selective_lookup_join(unexpired_df, pending_df, USERS.key, "left_semi")
    )
    changes_df = takeovers(versions_df, USERS.key, ["id", "email"])
    return join_versions_as_of(
        affected_df, changes_df, USERS.key, "occurred_at"
    ).select(
        "action_id",
        "user_id",
        "occurred_at",
        col("version.id").alias("old_version_id"),
        col("version.email").alias("old_email"),
        "new_from",
        "new_email",
    )


def missing_users(
    actions_df: DataFrame, log_df: DataFrame, dim_df: DataFrame, watermark: datetime
) -> DataFrame:
    """Find users that are referenced by actions but missing from the dimension.

    ``outlook`` is ``pending`` if the next cycle will load the user, ``missed`` if all their log rows
    are at or below the watermark, and ``unknown`` if they have no log rows.
    """
    referenced_users_df = (
        actions_df.filter(filled("user_id"))
        .groupBy("user_id")
        .agg(
            count_distinct("action_id").alias("actions"),
            F.min("occurred_at").alias("first_seen"),
            F.max("occurred_at").alias("last_seen"),
        )
    )
    load_status = when(F.max("ts_db") > instant(watermark), "pending").otherwise(
        "missed"
    )
    return (
        referenced_users_df.join(
            dim_df.select("user_id").distinct(), "user_id", "left_anti"
        )
        .join(
            log_df.groupBy("user_id").agg(load_status.alias("outlook")),
            "user_id",
            "left",
        )
        .fillna({"outlook": "unknown"})
    )


def action_intervals(actions_df: DataFrame) -> DataFrame:
    """Collapse each user's consecutive same-kind actions into intervals numbered by ``spell_no``."""
    events_df = materialize_if_large(
        actions_df.select(
            "user_id", "kind", "action_id", col("occurred_at").alias("actual_from")
        )
        .dropna()
        .distinct()
    )
    intervals_df = chain_versions(
        events_df, USERS.key, ["kind"], tie_break=["action_id"]
    )
    numbered_df = Timeline(events_df, USERS.key, ["actual_from"]).annotate(
        intervals_df, spell_no=RowNumber()
    )
    return numbered_df.select(
        "user_id",
        "spell_no",
        "kind",
        col("actual_from").alias("spell_from"),
        col("actual_to").alias("spell_to"),
    )


def join_versions_to_action_intervals(
    dim_df: DataFrame, actions_df: DataFrame
) -> DataFrame:
    """Return the overlaps between each user's versions and action intervals.

    A user's action intervals are contiguous, so a version overlaps exactly the range from the interval
    containing its start to the one containing its end. Only overlapping pairs are generated.
    """
    intervals_df = materialize(action_intervals(actions_df))
    endpoints = array("actual_from", just_before(coalesce_open_end("actual_to")))
    versions_df = dim_df.filter(filled("user_id") & has_duration()).select(
        "user_id", col("id").alias("version_id"), "email", "actual_from", "actual_to"
    )
    endpoint_matches_df = as_of_join(
        versions_df.withColumn("edge", explode(endpoints)),
        intervals_df.select("user_id", "spell_from", "spell_no"),
        USERS.key,
        at="edge",
        since="spell_from",
        tie_break="spell_no",
        name="spell",
    )
    ranges_df = endpoint_matches_df.groupBy(*versions_df.columns).agg(
        F.min(coalesce("spell.spell_no", lit(1))).alias("first_no"),
        F.max("spell.spell_no").alias("last_no"),
    )
    pairs_df = explode_range(ranges_df, "first_no", "last_no", "spell_no")
    return lookup_join(pairs_df, intervals_df, ["user_id", "spell_no"], "inner").select(
        "user_id",
        "version_id",
        "email",
        "kind",
        greatest("actual_from", "spell_from").alias("valid_from"),
        least("actual_to", "spell_to").alias("valid_to"),
    )
