"""Build histories with a version for every tracked change, regardless of batch boundaries.

An *event* is a row image of a key at a non-null ``actual_from`` timestamp. Events become versions
in three steps: deduplicate by key and timestamp, drop events with no tracked change, and close each
version at the start of the next.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from dimhistory.functions.logic import differs_from, filled
from dimhistory.functions.times import instant, descending_time_key
from dimhistory.operators.folds import Lead, MaxBefore
from dimhistory.operators.keyed import lookup_join
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.timeline import Timeline
from dimhistory.spec import VALIDITY_COLUMNS, DimensionSpec
from dimhistory.versioning import merge
from dimhistory.versioning.staging import filter_valid_rows
from dimhistory.workspace import materialize


def chain_versions(
    events: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    tie_break: Sequence[str],
    pinned: Column | bool = False,
) -> DataFrame:
    """Convert events into contiguous versions, adding ``actual_to`` and ``is_actual``.

    Events with the same key and timestamp are deduplicated to the greatest by ``tie_break``. A
    retained event that matches ``pinned`` opens a version even if no tracked column changed. All
    three steps share one shuffle and one sort.
    """
    events = events.withColumn("_time_left", descending_time_key("actual_from"))
    # Sort by time ascending, then tie-break descending. The maximum preceding event is then the
    # retained event of the previous timestamp or, for a duplicate, of its own timestamp.
    timeline = Timeline(events, key, ["_time_left", *tie_break], descending=True)
    event_struct = struct(*dict.fromkeys(("actual_from", *tie_break, *tracked)))
    is_first_at_timestamp = differs_from("_before", ["actual_from"])
    has_changed = differs_from("_before", tracked)
    versions = timeline.annotate(
        timeline.sliced(events), _before=MaxBefore(event_struct)
    ).filter(isnull("_before") | (is_first_at_timestamp & (has_changed | pinned)))
    chained = timeline.annotate(versions.drop("_before"), actual_to=Lead("actual_from"))
    flagged = chained.withColumn("is_actual", isnull("actual_to"))
    return timeline.unsliced(flagged).drop("_time_left")


def build_log_versions(valid_rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build versions from valid log rows, keeping all columns and adding the validity columns."""
    events = valid_rows.withColumn("actual_from", col(spec.sequence))
    return chain_versions(events, spec.key, spec.tracked, spec.tie_break)


def build_full_history(log: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rebuild the dimension from the entire log, assigning ids in key and time order."""
    versions = build_log_versions(filter_valid_rows(log, spec), spec)
    payload = spec.payload_in(log.columns)
    return add_row_numbers(
        versions.select(*payload, *VALIDITY_COLUMNS), "id", [*spec.key, "actual_from"]
    )


def plan_catch_up(
    log: DataFrame,
    dimension: DataFrame,
    spec: DimensionSpec,
    watermark: datetime,
    last_id: int,
) -> DataFrame:
    """Build a change set with every pending change for each key, not just the latest.

    Each key's current version is prepended as a baseline event at the watermark, so the first
    pending row is compared against it.
    """
    projected = dimension.select("id", *spec.key, *spec.tracked, "is_actual")
    baseline = merge.get_current_versions(projected, spec).select(
        *spec.key, *spec.tracked, instant(watermark).alias(spec.sequence)
    )
    events = filter_valid_rows(log, spec, above=watermark).unionByName(
        baseline, allowMissingColumns=True
    )
    versions = materialize(
        build_log_versions(events, spec)
        .filter(col("actual_from") > instant(watermark))
        .select(*spec.payload_in(log.columns), *VALIDITY_COLUMNS)
    )
    first_changes = versions.groupBy(*spec.key).agg(
        F.min("actual_from").alias("_changed_at")
    )
    outdated = lookup_join(
        dimension.filter("is_actual"), first_changes, spec.key, "inner"
    )
    closed = merge.close_versions(outdated, col("_changed_at")).drop("_changed_at")
    return merge.change_set(closed, merge.build_insert_changes(versions, spec, last_id))


def backfill_late_rows(
    log: DataFrame, dimension: DataFrame, spec: DimensionSpec, watermark: datetime
) -> DataFrame:
    """Backfill the stored history with changes at or below the watermark that the loader skipped.

    Each row has either the ``version_id`` of a stored version or the ``log_id`` of a backfilled
    row. A stored version takes precedence over a log row with the same timestamp, and is kept even
    if its tracked values match the previous version.
    """
    null_id = lit(None).cast("bigint")
    stored_versions = dimension.filter(filled(*spec.key, "actual_from")).select(
        *spec.key,
        col("id").alias("version_id"),
        null_id.alias("log_id"),
        *spec.tracked,
        "actual_from",
    )
    log_events = (
        filter_valid_rows(log, spec)
        .filter(col(spec.sequence) <= instant(watermark))
        .select(*spec.key, null_id, "id", *spec.tracked, spec.sequence)
    )
    return chain_versions(
        stored_versions.union(log_events),
        spec.key,
        spec.tracked,
        tie_break=["version_id", "log_id"],
        pinned=isnotnull("version_id"),
    )
