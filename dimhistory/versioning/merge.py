"""Merge a staged batch into an SCD Type 2 dimension.

A load is expressed as a *change set*: the final state of every row it closes or inserts, each with
an ``action``. Stores apply a change set without rewriting the closed history.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from dimhistory.functions.logic import any_of, differs_from, filled, is_true
from dimhistory.functions.times import instant
from dimhistory.operators.keyed import latest_per_key, lookup_join
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.sizing import is_small
from dimhistory.spec import VALIDITY_COLUMNS, DimensionSpec
from dimhistory.versioning.staging import watermark_expr, stage_batch
from dimhistory.workspace import materialize, materialize_with_metrics

# Load cycles distinguish successor versions from new keys. Other loads use a plain insert.
CLOSE = "close"
SUCCESSOR = "successor"
NEW = "new"
INSERT = "insert"


def get_current_versions(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the current version of each non-null key.

    If manual edits left several current versions, the one with the highest id is used.
    """
    return latest_per_key(
        dimension.filter("is_actual").dropna(subset=spec.key), spec.key, ["id"]
    )


def max_version_id() -> Column:
    """Return an aggregate expression for the highest version id, or 0 if there is none."""
    return coalesce(F.max("id"), lit(0))


def open_versions(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Convert row images into current versions, valid from their sequence timestamp."""
    return df.withColumns(
        {
            "actual_from": col(spec.sequence),
            "actual_to": lit(None).cast("timestamp_ntz"),
            "is_actual": lit(True),
        }
    )


def dimension_schema(log: DataFrame, spec: DimensionSpec) -> StructType:
    """Derive the schema of the target dimension from a change log."""
    if dict(log.dtypes).get(spec.sequence) != "timestamp_ntz":
        raise TypeError(f"the log needs {spec.sequence} as a timestamp_ntz column")
    images = log.select(
        lit(None).cast("bigint").alias("id"), *spec.payload_in(log.columns)
    )
    return open_versions(images, spec).schema


def close_versions(versions: DataFrame, end_time: Column) -> DataFrame:
    """Close versions at ``end_time``, changing only ``actual_to`` and ``is_actual``."""
    return versions.withColumns({"actual_to": end_time, "is_actual": lit(False)})


def is_merge_candidate(spec: DimensionSpec, watermark: datetime) -> Column:
    """Return a predicate for versions that a row above ``watermark`` can close or succeed."""
    return filled(*spec.key) & is_true(
        col("is_actual") | (col("actual_to") > instant(watermark))
    )


def nullify_non_candidates(
    versions: DataFrame, spec: DimensionSpec, watermark: datetime
) -> DataFrame:
    """Null the non-key columns of non-candidate versions, which only show that a key exists."""
    candidate_row = when(is_merge_candidate(spec, watermark), struct("*")).alias(
        "_whole"
    )
    columns = (
        name if name in spec.key else f"_whole.{name}" for name in versions.columns
    )
    return versions.select(*spec.key, candidate_row).select(*columns)


def get_merge_candidates(
    versions: DataFrame,
    spec: DimensionSpec,
    watermark: datetime,
    has_closed_keys: bool = True,
) -> DataFrame:
    """Prune ``versions`` without changing the result of merging rows above ``watermark``.

    Non-candidate history is reduced to one row per key before any shuffle, and candidates are not
    shuffled at all. Set ``has_closed_keys`` to False only if every key has a current version; this
    skips the second scan that collects the keys of non-candidates.
    """
    is_candidate = is_merge_candidate(spec, watermark)
    if not has_closed_keys:
        return versions.filter(is_candidate)
    existing_keys = versions.filter(~is_candidate).select(*spec.key).distinct()
    return versions.filter(is_candidate).unionByName(
        existing_keys, allowMissingColumns=True
    )


def _join_staged(
    dimension: DataFrame,
    staged: DataFrame,
    spec: DimensionSpec,
    also: Sequence[str] = (),
) -> DataFrame:
    """Inner join versions to staged rows by key, adding the staged values as struct ``_staged``."""
    values = struct(spec.sequence, *spec.tracked, *also).alias("_staged")
    return lookup_join(dimension, staged.select(*spec.key, values), spec.key, "inner")


def _outdated(spec: DimensionSpec) -> Column:
    return col("is_actual") & differs_from("_staged", spec.tracked)


def _ends_at_staged(spec: DimensionSpec) -> Column:
    return is_true(
        _outdated(spec) | (col("actual_to") == col(f"_staged.{spec.sequence}"))
    )


def _insert_action() -> Column:
    """Derive a staged row's insert action from ``_succeeds``, which is null for a new key."""
    return when(isnull("_succeeds"), NEW).when(col("_succeeds"), SUCCESSOR)


def close_changed(
    dimension: DataFrame, staged: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return current versions that differ from their staged row, closed at that row's sequence."""
    outdated = _join_staged(dimension, staged, spec).filter(_outdated(spec))
    return close_versions(outdated, col(f"_staged.{spec.sequence}")).drop("_staged")


def classify_inserts(
    dimension: DataFrame, staged: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the staged rows to insert as versions, each with its ``action``.

    A row is new if its key has no version, current or closed. It is a successor if, after changed
    versions are closed, a version of its key ends at its sequence. A key with only closed versions
    is therefore not reopened unless one of them ends at exactly that timestamp.
    """
    matches = (
        _join_staged(dimension, staged, spec)
        .groupBy(*spec.key)
        .agg(bool_or(_ends_at_staged(spec)).alias("_succeeds"))
    )
    classified = staged.join(matches, list(spec.key), "left").withColumn(
        "action", _insert_action()
    )
    return classified.select("action", *staged.columns).dropna(subset="action")


def changed_versions(
    dimension: DataFrame, staged: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the successor versions opened by a batch, without ids."""
    successors = classify_inserts(dimension, staged, spec).filter(
        col("action") == SUCCESSOR
    )
    return open_versions(successors.drop("action"), spec)


def new_keys(dimension: DataFrame, staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the initial versions of a batch's new keys, without ids."""
    new_rows = classify_inserts(dimension, staged, spec).filter(col("action") == NEW)
    return open_versions(new_rows.drop("action"), spec)


def detect_changes(
    dimension: DataFrame, staged: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Dry-run a merge, adding ``status`` and ``<column>_differs`` flags to each staged row.

    The status is ``new``, ``no_current``, ``changed`` or ``unchanged``. Carried columns also get a
    flag, but do not affect the status.
    """
    flags = {
        f"{name}_differs": is_true("is_actual") & differs_from("_staged", [name])
        for name in (*spec.tracked, *spec.carried)
    }
    matches = (
        _join_staged(dimension, staged, spec, also=spec.carried)
        .groupBy(*spec.key)
        .agg(
            bool_or(is_true("is_actual")).alias("_has_current"),
            *(bool_or(flag).alias(name) for name, flag in flags.items()),
        )
    )
    status = (
        when(isnull("_has_current"), "new")
        .when(~col("_has_current"), "no_current")
        .when(any_of(col(f"{name}_differs") for name in spec.tracked), "changed")
        .otherwise("unchanged")
    )
    return staged.join(matches, list(spec.key), "left").select(
        *staged.columns,
        status.alias("status"),
        *(is_true(name).alias(name) for name in flags),
    )


def assign_surrogate_keys(
    changes: DataFrame, spec: DimensionSpec, last_id: int, max_rows: int | None = None
) -> DataFrame:
    """Assign deterministic, consecutive ids to new versions, starting after ``last_id``.

    Successors are numbered before new keys, each in ascending key order with nulls last. Closed
    versions keep their existing ids.
    """
    if "id" not in changes.columns:
        changes = changes.withColumn("id", lit(None).cast("bigint"))
    order = ["id", col("action") == NEW, *map(asc_nulls_last, spec.key), "actual_from"]
    numbered = add_row_numbers(changes, "_number", order, last_id + 1, max_rows)
    other_cols = (name for name in changes.columns if name not in ("action", "id"))
    return numbered.select("action", coalesce("id", "_number").alias("id"), *other_cols)


def plan_full_load(
    staged: DataFrame,
    spec: DimensionSpec,
    last_id: int = 0,
    staged_count: int | None = None,
) -> DataFrame:
    """Build the change set for an empty dimension, which needs no change detection."""
    inserts = open_versions(staged, spec).withColumn("action", lit(NEW))
    return assign_surrogate_keys(inserts, spec, last_id, staged_count)


def plan_merge(
    dimension: DataFrame,
    staged: DataFrame,
    spec: DimensionSpec,
    last_id: int,
    staged_count: int | None = None,
    few_per_key: bool = False,
) -> DataFrame:
    """Build the change set for an incremental load.

    This combines ``close_changed`` and ``classify_inserts`` in a single join. Each matched version
    emits a row flagging whether the staged row is its successor, plus a close row if the version is
    outdated. An aggregation then combines each staged row with its flags. ``staged`` is read twice.

    The join uses a separate shuffle so that a skewed key with a long history can be split across
    tasks. Set ``few_per_key`` if there is no such skew, as with ``get_merge_candidates``. For a
    large batch, the join and aggregation then share a single shuffle.
    """
    values = [name for name in spec.payload_in(staged.columns) if name not in spec.key]
    end = col(f"_staged.{spec.sequence}")
    null_id = lit(None).cast("bigint")
    closed = struct(
        *values, "actual_from", end.alias("actual_to"), expr("false AS is_actual")
    )
    output_ids = when(_outdated(spec), array(null_id, "id")).otherwise(array(null_id))
    versions = dimension.withColumn("_known", lit(True))
    opened = open_versions(staged, spec).select(
        *spec.key, struct(*values, *VALIDITY_COLUMNS).alias("_opened")
    )
    if few_per_key and not is_small(staged):
        joined = opened.join(versions, list(spec.key), "left").withColumn(
            "_staged", col("_opened")
        )
    else:
        joined = _join_staged(versions, staged, spec).unionByName(
            opened, allowMissingColumns=True
        )
    exploded = joined.withColumn("id", explode(output_ids)).select(
        *spec.key,
        "id",
        when(col("_known"), _ends_at_staged(spec)).alias("_succeeds"),
        when(isnotnull("id"), closed).otherwise(col("_opened")).alias("_version"),
    )
    action = when(isnotnull("id"), CLOSE).otherwise(_insert_action())
    changes = (
        exploded.groupBy(*spec.key, "id")
        .agg(
            bool_or("_succeeds").alias("_succeeds"),
            first("_version", True).alias("_version"),
        )
        .select(action.alias("action"), "id", *spec.key, "_version.*")
        .select("action", "id", *spec.payload_in(staged.columns), *VALIDITY_COLUMNS)
        .dropna(subset="action")
    )
    # After manual edits, one staged row can close any number of versions.
    max_rows = staged_count if is_small(dimension) else None
    return assign_surrogate_keys(changes, spec, last_id, max_rows)


def build_insert_changes(
    versions: DataFrame, spec: DimensionSpec, last_id: int
) -> DataFrame:
    """Convert versions into change set rows with the ``insert`` action and surrogate keys."""
    return assign_surrogate_keys(
        versions.withColumn("action", lit(INSERT)), spec, last_id
    )


def change_set(closed: DataFrame, inserts: DataFrame) -> DataFrame:
    """Union closed versions with inserts that already have an action and id."""
    # Closed versions are spread across the dimension. Rebalance to avoid one small file per task.
    return inserts.unionByName(
        closed.withColumn("action", lit(CLOSE)).hint("rebalance")
    )


def apply_changes(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the dimension with a change set applied. ``changes`` is read twice."""
    closed_ids = changes.filter(col("action") == CLOSE).select("id")
    return dimension.join(closed_ids, "id", "left_anti").unionByName(
        changes.drop("action")
    )


def full_load(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build an initial dimension in which every staged row is a current version."""
    return plan_full_load(staged, spec).drop("action")


def merge(dimension: DataFrame, staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the dimension after an incremental load of ``staged``."""
    last_id = dimension.agg(max_version_id()).first()[0]
    return apply_changes(
        dimension,
        materialize(_plan_materialized_merge(dimension, staged, spec, last_id)),
    )


def plan_cycle(log: DataFrame, dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build the next load cycle's change set for a dimension passed as a plain DataFrame."""
    watermark, last_id = dimension.agg(watermark_expr(spec), max_version_id()).first()
    return _plan_materialized_merge(
        dimension, stage_batch(log, watermark, spec), spec, last_id
    )


def run_batch(log: DataFrame, dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the dimension after the next load cycle. Idempotent for the same log."""
    return apply_changes(dimension, materialize(plan_cycle(log, dimension, spec)))


def _plan_materialized_merge(
    dimension: DataFrame, staged: DataFrame, spec: DimensionSpec, last_id: int
) -> DataFrame:
    """Materialize ``staged`` before calling ``plan_merge`` so it is computed only once."""
    staged, metrics = materialize_with_metrics(staged, rows=count("*"))
    return plan_merge(dimension, staged, spec, last_id, metrics["rows"])
