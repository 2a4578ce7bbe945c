"""An SCD2 dimension stored in Parquet."""

from dataclasses import dataclass
from datetime import datetime
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull
from pyspark.sql.types import StructType

from dimhistory.functions.logic import is_true
from dimhistory.operators.constraints import (
    enforce_constraints,
    null_counts,
    raise_on_violations,
)
from dimhistory.operators.keyed import latest_per_key, prefilter_by_keys
from dimhistory.operators.sizing import target_bucket_bytes, is_small
from dimhistory.sources.keyed_table import KeyedTable
from dimhistory.sources.store import Store
from dimhistory.spec import MIN_WATERMARK, VERSION_COLUMNS, DimensionSpec
from dimhistory.versioning.merge import (
    CLOSE,
    NEW,
    SUCCESSOR,
    nullify_non_candidates,
    is_merge_candidate,
    get_merge_candidates,
)
from dimhistory.workspace import materialize_with_metrics, scratch_scope

_HISTORY = "versions"
_MERGE_CANDIDATES = "at_stake"


@dataclass(frozen=True)
class DimensionState:
    """Dimension metadata that a load cycle needs before reading any versions."""

    mark: datetime = MIN_WATERMARK
    last_id: int = 0
    rows: int = 0


@dataclass(frozen=True)
class InsertCounts:
    """The number of versions a change set inserted, and how many of them were marked as new."""

    total: int = 0
    new: int = 0


def insert_count_aggregates() -> dict[str, Column]:
    """Return the aggregates that compute the ``InsertCounts`` fields for a change set."""
    action = col("action")
    return {"total": count_if(action != CLOSE), "new": count_if(action == NEW)}


def _has_closes_without_successor() -> Column:
    """Return an aggregate that checks a change set for closed versions without a successor."""
    is_closed = isnotnull("action") & ~is_true("is_actual")
    return count_if(is_closed) != count_if(col("action") == SUCCESSOR)


class LoadTarget(Protocol):
    """The storage-independent dimension interface used by the loader."""

    spec: DimensionSpec

    def state(self) -> DimensionState: ...

    def versions_of(self, staged: DataFrame) -> DataFrame:
        """Return the versions to compare with ``staged``, with limited history per key."""

    def apply(self, changes: DataFrame) -> InsertCounts:
        """Apply the closes and inserts of a change set atomically."""


class Dimension:
    """A dimension stored at ``root``.

    Finalized versions are kept in an append-only history table that load cycles never read. Merge
    candidates, the versions a load can still change, are bucketed by key. A cycle reads and
    rewrites only the buckets for its keys, and a full read is a union of the two tables. An adopted
    or overwritten dimension remains a single table until the next change splits it. A dimension
    that fits in one bucket is rewritten in full.

    A key has *ended* if it has no current version. To avoid treating such a key as new, finalized
    versions leave one placeholder row per key in the buckets. Load cycles never end a key, so a
    dimension written only by load cycles needs no placeholders.
    """

    def __init__(self, spark: SparkSession, root: str, spec: DimensionSpec):
        self.store = Store(spark, root)
        self.spec = spec
        self._at_stake = KeyedTable(
            self.store, _MERGE_CANDIDATES, [*spec.key, "id"], bucket_by=spec.key
        )

    def exists(self) -> bool:
        return self.store.has(_HISTORY)

    def create(self, schema: StructType) -> None:
        with self.store.transaction():
            self.store.create(_HISTORY, schema)
            self.store.drop(_MERGE_CANDIDATES)

    def state(self) -> DimensionState:
        properties = self.store.properties
        watermark = (
            datetime.fromisoformat(properties["newest"])
            if properties.get("newest")
            else MIN_WATERMARK
        )
        return DimensionState(
            watermark, properties.get("last_id") or 0, properties.get("rows", 0)
        )

    def read(self) -> DataFrame:
        """Return all versions as of the last completed commit."""
        with self.store.transaction():
            history = self.store.read(_HISTORY)
            if not self._at_stake.exists():
                return history
            return history.union(self._at_stake.read().filter(isnotnull("id")))

    def read_current(self) -> DataFrame:
        """Return the current versions, excluding those with a null in any key column."""
        with self.store.transaction():
            versions = self.store.read(
                _MERGE_CANDIDATES if self._at_stake.exists() else _HISTORY
            )
            return versions.filter("is_actual").dropna(subset=self.spec.key)

    def versions_of(self, staged: DataFrame) -> DataFrame:
        """Return the versions to compare with ``staged``, with limited history per key."""
        if self._at_stake.exists():
            return prefilter_by_keys(
                self._at_stake.read_near(staged), staged, self.spec.key
            )
        versions = self.read()
        if is_small(versions):
            return versions
        prefiltered = prefilter_by_keys(versions, staged, self.spec.key)
        return get_merge_candidates(
            prefiltered, self.spec, self.state().mark, self._may_have_ended_keys()
        )

    def adopt(self, path: str, schema: str) -> "Dimension":
        """Register and validate an existing Parquet dimension without copying or modifying it."""
        with self.store.transaction():
            if self.exists():
                raise FileExistsError(
                    f"there already is a dimension in {self.store.folder.root}"
                )
            self.store.adopt(_HISTORY, path, StructType.fromDDL(schema))
            self._check_and_measure()
        return self

    def replace(self, versions: DataFrame) -> DataFrame:
        """Overwrite the dimension with ``versions``, unless they violate a constraint.

        Returns the rows as stored, including any columns that are not in the dimension schema.
        """
        dimension_columns = [
            name
            for name in versions.columns
            if name in (*self.spec.payload, *VERSION_COLUMNS)
        ]
        with self.store.transaction():
            self.create(versions.select(*dimension_columns).schema)
            segment = self.store.append(_HISTORY, versions)
            self._check_and_measure()
        return self.store.read_segments([segment], versions.schema)

    def apply(self, changes: DataFrame) -> InsertCounts:
        """Apply the closes and inserts of a change set atomically."""
        checks = null_counts(self.spec.required)
        max_timestamp = F.max(self.spec.sequence).cast("string")
        metric_exprs = {
            "newest": max_timestamp,
            "ends_keys": _has_closes_without_successor(),
            **insert_count_aggregates(),
            **checks,
        }
        with scratch_scope(self.store.spark), self.store.transaction():
            previous_state = self.state()
            use_buckets = previous_state.rows and self._needs_buckets()
            if use_buckets:
                changes, metrics = materialize_with_metrics(
                    changes, changes=count("*"), **metric_exprs
                )
            else:
                metrics = self._rewrite(changes, metric_exprs)
            raise_on_violations({rule: metrics[rule] for rule in checks})
            insert_counts = InsertCounts(metrics["total"], metrics["new"])
            timestamps = filter(
                None, (self.store.properties.get("newest"), metrics["newest"])
            )
            self.store.set_properties(
                newest=max(timestamps, key=datetime.fromisoformat, default=None),
                last_id=previous_state.last_id + insert_counts.total,
                rows=previous_state.rows + insert_counts.total,
                ended_keys=self._may_have_ended_keys() or metrics["ends_keys"],
            )
            if use_buckets and metrics["changes"]:
                self._merge(changes)
        return insert_counts

    def _may_have_ended_keys(self) -> bool:
        return bool(self.state().rows) and self.store.properties.get("ended_keys", True)

    def _needs_buckets(self) -> bool:
        bucket_bytes = target_bucket_bytes(self.store.spark)
        return self._at_stake.exists() or self.store.size(_HISTORY) > bucket_bytes

    def _rewrite(
        self, changes: DataFrame, metric_exprs: dict[str, Column]
    ) -> dict[str, Any]:
        """Rewrite a small dimension with ``changes`` in one job and return the write metrics."""
        if self.state().rows:
            combined = changes.unionByName(self.read(), allowMissingColumns=True)
            changes = latest_per_key(combined, ["id"], ["action"])
        self.create(self.store.schema(_HISTORY))
        return self.store.append(_HISTORY, changes, **metric_exprs).figures

    def _merge(self, changes: DataFrame) -> None:
        """Upsert materialized changes into their buckets and append finalized versions to history."""
        spec = self.spec
        watermark = self.state().mark
        may_have_ended_keys = self._may_have_ended_keys()
        changed_versions = changes.select(*self.store.schema(_HISTORY).names)
        incoming_versions = changed_versions
        if not self._at_stake.exists():
            unbucketed = self.store.read(_HISTORY)
            self._at_stake.upsert(
                get_merge_candidates(unbucketed, spec, watermark, may_have_ended_keys)
            )
            self.store.create(_HISTORY, unbucketed.schema)
            incoming_versions = changed_versions.union(unbucketed)
        # Inserts have unused ids, so only closes and placeholder rows can replace a stored row.
        rows_to_insert = nullify_non_candidates(changed_versions, spec, watermark)
        key_columns = self._at_stake.key
        keys_to_delete = changes.filter(col("action") == CLOSE).select(*key_columns)
        if may_have_ended_keys:
            keys_to_delete = keys_to_delete.union(
                rows_to_insert.filter(isnull("id")).select(*key_columns)
            )
        else:
            rows_to_insert = rows_to_insert.filter(isnotnull("id"))
        self._at_stake.exchange(keys_to_delete, rows_to_insert)
        self.store.extend(
            _HISTORY, incoming_versions.filter(~is_merge_candidate(spec, watermark))
        )

    def _check_and_measure(self) -> None:
        sequence = self.spec.sequence
        metrics = enforce_constraints(
            self.read(), self.spec.required, col("id"), greatest=["id", sequence]
        )
        # Ids are never reused, even after their versions are rolled back or archived.
        max_ids = [
            max_id
            for max_id in (metrics["id"], self.store.properties.get("last_id"))
            if max_id
        ]
        self.store.set_properties(
            newest=metrics[sequence] and metrics[sequence].isoformat(),
            last_id=max(max_ids, default=0),
            rows=metrics["rows"],
            ended_keys=True,
        )
