"""Dimension corrections outside regular loads: rollback, repair and Type 1 overwrite."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from dimhistory.functions.logic import differs_from, filled, is_true
from dimhistory.functions.times import instant
from dimhistory.operators.keyed import latest_per_key, lookup_join
from dimhistory.spec import DimensionSpec
from dimhistory.versioning.history import VALIDITY_COLUMNS, chain_versions
from dimhistory.versioning.staging import filter_valid_rows


def is_loaded_after(cutoff: datetime, spec: DimensionSpec) -> Column:
    """Return a predicate for the versions removed by a rollback to ``cutoff``."""
    return is_true(col(spec.sequence) > instant(cutoff))


def roll_back(dimension: DataFrame, cutoff: datetime, spec: DimensionSpec) -> DataFrame:
    """Roll the dimension back by removing versions whose sequence is after ``cutoff``.

    Versions closed after the cutoff become current again and are flagged ``reopened``. Removing
    rows also lowers the watermark, so the loader reprocesses the later changes.
    """
    reopened = is_true(col("actual_to") > instant(cutoff))
    return dimension.filter(~is_loaded_after(cutoff, spec)).withColumns(
        {
            "actual_to": when(~reopened, col("actual_to")),
            "is_actual": reopened | col("is_actual"),
            "reopened": reopened,
        }
    )


def _effective_start(spec: DimensionSpec) -> Column:
    """Return a version's start time, preferring the sequence that ``actual_from`` is copied from."""
    return coalesce(spec.sequence, "actual_from")


def repair(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rebuild a contiguous history with exactly one current version per key.

    Modified rows are flagged ``repaired``. Rows with an incomplete key or no start time,
    duplicates and rows with no tracked change are dropped.
    """
    rebuilt_cols = (spec.sequence, *VALIDITY_COLUMNS)
    start = _effective_start(spec)
    events = dimension.filter(filled(*spec.key) & start.isNotNull()).withColumns(
        {"_stored": struct(*rebuilt_cols), spec.sequence: start, "actual_from": start}
    )
    chain = chain_versions(events, spec.key, spec.tracked, tie_break=["id"])
    return chain.select(
        *dimension.columns, differs_from("_stored", rebuilt_cols).alias("repaired")
    )


def get_rows_removed_by_repair(
    dimension: DataFrame, repaired: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the rows dropped by ``repair``, with a ``reason`` column."""
    dedup_key = [*spec.key, "_start"]
    versions = dimension.withColumn("_start", _effective_start(spec))
    max_ids = versions.groupBy(*dedup_key).agg(F.max("id").alias("_winner"))
    removed = versions.join(repaired.select("id"), "id", "left_anti")
    reason = (
        when(~filled(*spec.key), "no_key")
        .when(isnull("_start"), "no_start")
        .when(col("id") != col("_winner"), "doubled")
        .otherwise("no_change")
    )
    return lookup_join(removed, max_ids, dedup_key).select(
        *dimension.columns, reason.alias("reason")
    )


def overwrite_type1_column(
    log: DataFrame, dimension: DataFrame, column: str, spec: DimensionSpec
) -> DataFrame:
    """Overwrite a carried column in all versions of a key with its latest non-null log value.

    The loader ignores these corrections because they do not create a version. A value is skipped
    if the key has a version newer than its source row. Modified rows are flagged ``corrected``.
    """
    key = list(spec.key)
    updates = (
        filter_valid_rows(log, spec)
        .filter(isnotnull(column))
        .select(*key, *spec.order, column)
    )
    latest_stored = dimension.groupBy(*key).agg(
        F.max(spec.sequence).alias("_newest_stored")
    )
    corrections = (
        latest_per_key(updates, key, spec.order)
        .join(latest_stored, key)
        .filter(~is_true(col("_newest_stored") > col(spec.sequence)))
        .select(*key, col(column).alias("_correction"))
    )
    value = coalesce("_correction", column)
    return (
        lookup_join(dimension, corrections, key)
        .withColumns({column: value, "corrected": ~value.eqNullSafe(col(column))})
        .drop("_correction")
    )
