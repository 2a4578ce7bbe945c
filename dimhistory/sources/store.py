"""Parquet tables with atomic multi-table commits.

Every write goes to a new directory, a *segment*, under ``data/``. It becomes visible when a
numbered manifest under ``commits/`` lists it. Readers use the latest manifest, so a job that fails
partway leaves only unreferenced files. Nothing is overwritten or deleted. A store supports one
writer at a time; a concurrent writer fails on commit.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

from dimhistory.files import Folder

# Tiered compaction of small appends merges this many segments of one tier into one of the next.
SEGMENTS_PER_TIER = 16

_BUCKET = "_bucket"


@dataclass(frozen=True)
class Segment:
    """A directory of Parquet files, with the metrics (``figures``) observed while writing it."""

    path: str
    partition_by: str | None = None
    adopted: bool = False
    tier: int = 0
    bucket: int | None = None
    figures: dict[str, Any] = field(default_factory=dict)


class Store:
    """Named tables and properties under one root path. Each thread needs its own instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._newest = 0
        self._newest_text = json.dumps({"tables": {}, "properties": {}})
        self._draft: dict[str, Any] | None = None

    @property
    def version(self) -> int:
        """The number of commits, as of the start of the transaction if one is open."""
        self._manifest()
        return self._newest

    @property
    def properties(self) -> dict[str, Any]:
        return dict(self._manifest()["properties"])

    def has(self, name: str) -> bool:
        return name in self._manifest()["tables"]

    def schema(self, name: str) -> StructType:
        if not self.has(name):
            raise FileNotFoundError(
                f"no table {name!r} has been committed in {self.folder.root}"
            )
        return StructType.fromJson(self._manifest()["tables"][name]["schema"])

    def segments(self, name: str) -> list[Segment]:
        table = self._manifest()["tables"].get(name, {"segments": []})
        return [Segment(**entry) for entry in table["segments"]]

    def location(self, segment: Segment) -> str:
        return segment.path if segment.adopted else f"{self.folder.root}/{segment.path}"

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(
            Folder(self.spark, self.location(seg)).size() for seg in self.segments(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later commits don't affect the returned DataFrame."""
        with self.transaction():
            return self.read_segments(self.segments(name), self.schema(name))

    def read_segments(self, segments: list[Segment], schema: StructType) -> DataFrame:
        if not segments:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        if not any(seg.partition_by for seg in segments):
            return self.spark.read.schema(schema).parquet(*map(self.location, segments))
        # Spark's partition discovery handles only one root path at a time.
        path_groups = [[self.location(seg)] for seg in segments if seg.partition_by]
        path_groups.append(
            [self.location(seg) for seg in segments if not seg.partition_by]
        )
        dfs = [
            self.spark.read.schema(schema).parquet(*paths)
            for paths in path_groups
            if paths
        ]
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)

    def notes(self, schema: str) -> DataFrame:
        """Return one row per commit that has a note, with the fields named in ``schema``."""
        if not self.version:
            return self.read_segments([], StructType.fromDDL(schema))
        manifests = self.spark.read.json(
            f"{self.folder.root}/commits", f"note struct<{schema}>"
        )
        return manifests.filter(isnotnull("note")).select("note.*")

    def unlisted_folders(self) -> list[str]:
        """Return orphaned segment directories, replaced by later commits or left by failed jobs.

        They can be purged once no active reader needs an earlier commit. Segments that could
        belong to an in-progress commit are excluded.
        """
        with self.transaction():
            live_paths = {
                seg.path
                for name in self._draft["tables"]
                for seg in self.segments(name)
            }
            bucket_roots = {path.rpartition(f"/{_BUCKET}=")[0] for path in live_paths}
            written_paths = [
                f"data/{table}/{segment}"
                for table in self.folder.children("data")
                for segment in self.folder.children(f"data/{table}")
                if int(segment.split("-")[0]) <= self.version
            ]
            return [
                f"{self.folder.root}/{folder}"
                for path in written_paths
                for folder in (
                    self._bucket_folders(path) if path in bucket_roots else [path]
                )
                if folder not in live_paths
            ]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes atomically, or roll them back if it raises.

        Reads in the block see the snapshot at its start plus its own writes. A nested transaction
        joins the outer one.
        """
        if self._draft is not None:
            yield
            return
        self._draft = self._manifest() | {"note": None}
        initial_json = json.dumps(self._draft)
        try:
            yield
            manifest_json = json.dumps(self._draft)
            if manifest_json != initial_json:
                self.folder.publish_text(
                    _manifest_name(self._newest + 1), manifest_json
                )
                self._newest, self._newest_text = self._newest + 1, manifest_json
        finally:
            self._draft = None

    def set_properties(self, **properties: Any) -> None:
        """Set store properties, which persist across commits until overwritten."""
        with self.transaction():
            self._draft["properties"].update(properties)

    def set_note(self, **fields: Any) -> None:
        """Attach descriptive metadata to the current commit only."""
        with self.transaction():
            self._draft["note"] = fields

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table with the given schema, replacing any existing one."""
        with self.transaction():
            schema_json = schema.toNullable().jsonValue()
            self._draft["tables"][name] = {"schema": schema_json, "segments": []}

    def drop(self, name: str) -> None:
        """Drop a table from the store if it exists."""
        with self.transaction():
            self._draft["tables"].pop(name, None)

    def adopt(self, name: str, path: str, schema: StructType, **figures: Any) -> None:
        """Create a table from existing Parquet data without copying it.

        The data is treated as read-only and must not change while the table references it.
        """
        with self.transaction():
            self.create(name, schema)
            location = Folder(self.spark, path).address()
            self._add(name, Segment(location, adopted=True, figures=figures))

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        rebalance: bool = True,
        **figures: Column,
    ) -> Segment:
        """Append rows to a table, creating it if it does not exist.

        ``figures`` are aggregate metrics to observe during the write. Columns outside the table's
        schema are written to the segment's files, but are not part of the table. Without
        ``rebalance`` there is no shuffle, and each task writes a file to every partition it has
        rows for.
        """
        with self.transaction():
            if not self.has(name):
                self.create(name, df.schema)
            _require_columns(df, self.schema(name))
            path = f"data/{name}/{self.version + 1:08d}-{uuid.uuid4().hex}"
            observation = Observation()
            if partition_by and rebalance:
                # Rebalance to avoid small files while letting AQE split skewed partitions.
                df = df.hint("rebalance", partition_by)
            if figures:
                df = df.observe(
                    observation, *(agg.alias(key) for key, agg in figures.items())
                )
            df.write.parquet(f"{self.folder.root}/{path}", partitionBy=partition_by)
            segment = Segment(
                path, partition_by, figures=observation.get if figures else {}
            )
            self._add(name, segment)
            return segment

    def extend(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        **figures: Column,
    ) -> Segment:
        """Append with tiered compaction to limit the segment count of an ever-growing table."""
        with self.transaction():
            while (
                len(tail := self.segments(name)[-SEGMENTS_PER_TIER:])
                == SEGMENTS_PER_TIER
            ):
                if any(seg.adopted or seg.tier != tail[-1].tier for seg in tail):
                    break
                entries = self._draft["tables"][name]["segments"]
                del entries[-SEGMENTS_PER_TIER:]
                compacted_df = self.read_segments(tail, self.schema(name)).hint(
                    "rebalance"
                )
                self.append(name, compacted_df, partition_by, **figures)
                entries[-1]["tier"] = tail[-1].tier + 1
            return self.append(name, df, partition_by, **figures)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the stored table."""
        with self.transaction():
            self.create(name, df.schema)
            self.append(name, df, partition_by)
            return self.read(name)

    def replace_buckets(
        self,
        name: str,
        old_segments: list[Segment],
        bucketed_df: DataFrame,
        unbucketed_df: DataFrame,
        bucket: Column,
    ) -> None:
        """Replace ``old_segments`` with both DataFrames, writing one segment per ``bucket`` id.

        ``bucketed_df`` is already clustered by bucket, so only ``unbucketed_df`` is shuffled.
        """
        with self.transaction():
            shuffled_df = unbucketed_df.withColumn(_BUCKET, bucket).hint(
                "rebalance", _BUCKET
            )
            combined_df = bucketed_df.withColumn(_BUCKET, bucket).union(shuffled_df)
            written = self.append(name, combined_df, _BUCKET, rebalance=False)
            stale = {s.path for s in (*old_segments, written)}
            table = self._draft["tables"][name]
            table["segments"] = [
                entry for entry in table["segments"] if entry["path"] not in stale
            ]
            for folder in self._bucket_folders(written.path):
                self._add(name, Segment(folder, bucket=int(folder.rpartition("=")[2])))

    def _bucket_folders(self, path: str) -> list[str]:
        return [
            f"{path}/{name}"
            for name in self.folder.children(path)
            if name.startswith(_BUCKET)
        ]

    def _add(self, name: str, segment: Segment) -> None:
        self._draft["tables"][name]["segments"].append(asdict(segment))

    def _manifest(self) -> dict[str, Any]:
        if self._draft is not None:
            return self._draft
        # Versions are contiguous, so exponential search finds the latest without listing files.
        latest, step = self._newest, 1
        while step:
            if self.folder.exists(_manifest_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest != self._newest:
            self._newest, self._newest_text = latest, self.folder.read_text(
                _manifest_name(latest)
            )
        return json.loads(self._newest_text)


def _manifest_name(version: int) -> str:
    return f"commits/{version:012d}.json"


def _require_columns(df: DataFrame, schema: StructType) -> None:
    expected_dtypes = {
        (column.name, column.dataType.simpleString()) for column in schema
    }
    if missing := expected_dtypes - set(df.dtypes):
        raise ValueError(f"the rows lack these columns of the table: {sorted(missing)}")
