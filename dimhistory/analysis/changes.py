"""Reports on attribute changes between versions of a user."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from dimhistory.functions.logic import differs_from, filled
from dimhistory.functions.text import email_domain, normalize_text
from dimhistory.functions.times import instant
from dimhistory.operators.folds import LastBefore, RowNumber, Lag
from dimhistory.operators.keyed import latest_per_key, lookup_join
from dimhistory.operators.timeline import Timeline, annotate
from dimhistory.users import TRACKED_COLUMNS, USERS
from dimhistory.versioning.validity import VERSION_ORDER, is_valid_at


def _orderable_versions(dim_df: DataFrame) -> DataFrame:
    """Return the versions with a non-null user id and start timestamp."""
    return dim_df.filter(filled("user_id", "actual_from"))


def field_changes(dim_df: DataFrame) -> DataFrame:
    """Return one row per changed field, flagged ``cosmetic`` if only case or padding differs."""
    previous_version = Lag(struct("id", *TRACKED_COLUMNS))
    with_previous_df = annotate(
        _orderable_versions(dim_df), USERS.key, VERSION_ORDER, before=previous_version
    )
    field_structs = [
        struct(
            lit(name).alias("field"),
            col(f"before.{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in TRACKED_COLUMNS
    ]
    return (
        with_previous_df.filter(filled("before"))
        .select("id", "user_id", "before", "actual_from", inline(array(*field_structs)))
        .filter(~equal_null("old_value", "new_value"))
        .select(
            col("id").alias("version_id"),
            "field",
            "user_id",
            col("before.id").alias("previous_id"),
            col("actual_from").alias("changed_at"),
            "old_value",
            "new_value",
            equal_null(normalize_text("old_value"), normalize_text("new_value")).alias(
                "cosmetic"
            ),
        )
    )


def domain_transitions(dim_df: DataFrame) -> DataFrame:
    """Count email domain transitions, with each one's share of all moves from its source domain."""
    versions_df = _orderable_versions(dim_df).withColumn(
        "to_domain", email_domain("email")
    )
    transitions_df = (
        annotate(versions_df, USERS.key, VERSION_ORDER, from_domain=Lag("to_domain"))
        .filter(col("from_domain") != col("to_domain"))
        .groupBy("from_domain", "to_domain")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("users"))
    )
    totals_df = transitions_df.groupBy("from_domain").agg(
        F.sum("moves").alias("departures")
    )
    share = col("moves") / col("departures")
    return (
        lookup_join(transitions_df, totals_df, ["from_domain"])
        .withColumn("share", share)
        .drop("departures")
    )


def find_reversions(dim_df: DataFrame) -> DataFrame:
    """Find versions that revert to the tracked values of an earlier, non-adjacent version."""
    versions_df = _orderable_versions(dim_df)
    numbered_df = annotate(versions_df, USERS.key, VERSION_ORDER, position=RowNumber())
    timeline_by_values = Timeline(
        versions_df, USERS.key, [*TRACKED_COLUMNS, *VERSION_ORDER]
    )
    return (
        timeline_by_values.annotate(
            numbered_df, earlier=Lag(struct("id", "position", *TRACKED_COLUMNS))
        )
        .filter(~differs_from("earlier", TRACKED_COLUMNS))
        .select(
            "id",
            "user_id",
            "actual_from",
            col("earlier.id").alias("earlier_id"),
            (col("position") - col("earlier.position") - 1).alias("versions_between"),
        )
        .filter(col("versions_between") > 0)
    )


def current_with_previous(dim_df: DataFrame) -> DataFrame:
    """Return each user's current version with each tracked field's value before its last change."""
    versions_df = _orderable_versions(dim_df)
    timeline = Timeline(versions_df, USERS.key, VERSION_ORDER)
    with_previous_df = timeline.annotate(
        timeline.sliced(versions_df),
        before=Lag(struct(*TRACKED_COLUMNS)),
        version_no=RowNumber(),
    )
    # Each value is set only on the row where the change occurs, then forward-filled.
    change_exprs = {
        f"previous_{name}": when(differs_from("before", [name]), col(f"before.{name}"))
        for name in TRACKED_COLUMNS
    } | {"original_email": when(isnull("before"), col("email"))}
    forward_fills = {name: LastBefore(expr) for name, expr in change_exprs.items()}
    filled_df = timeline.annotate(with_previous_df, **forward_fills)
    current_df = filled_df.filter("is_actual").select(
        "user_id",
        col("id").alias("version_id"),
        "version_no",
        *TRACKED_COLUMNS,
        "actual_from",
        *(coalesce(expr, name).alias(name) for name, expr in change_exprs.items()),
    )
    return latest_per_key(current_df, USERS.key, ["version_no"])


def diff_snapshots(dim_df: DataFrame, old_ts: datetime, new_ts: datetime) -> DataFrame:
    """Return the users ``added``, ``removed`` or ``changed`` between two point-in-time snapshots."""
    snapshot_filters = {
        "old": is_valid_at(instant(old_ts)),
        "new": is_valid_at(instant(new_ts)),
    }
    version = struct(*VERSION_ORDER, struct(*TRACKED_COLUMNS).alias("image"))
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old.image") != col("new.image"), "changed")
    )
    return (
        dim_df.filter(
            filled("user_id") & (snapshot_filters["old"] | snapshot_filters["new"])
        )
        .groupBy("user_id")
        .agg(
            *(
                F.max(when(is_valid, version)).alias(side)
                for side, is_valid in snapshot_filters.items()
            )
        )
        .select(
            "user_id",
            change_type.alias("change"),
            *(col(f"{side}.id").alias(f"{side}_id") for side in snapshot_filters),
            *(
                col(f"{side}.image.{name}").alias(f"{side}_{name}")
                for name in TRACKED_COLUMNS
                for side in snapshot_filters
            ),
        )
        .filter(filled("change"))
    )
