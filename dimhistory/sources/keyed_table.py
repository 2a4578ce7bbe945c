"""A stored table with a unique key, hash-bucketed so that upserts rewrite only affected buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from dimhistory.operators.keyed import exclude_keys
from dimhistory.operators.sizing import target_bucket_bytes, estimated_bytes
from dimhistory.sources.store import Segment, Store

# Capping the bucket count keeps a manifest under a megabyte. Past the cap, buckets grow in size.
MAX_BUCKETS = 4096

# Rebucket when buckets exceed this multiple of their target size, even if only a few have changed.
_REBUCKET_FACTOR = 4

# Each write can add a file to every affected bucket. At this many, a shuffle compacts them.
FILES_PER_BUCKET = 8


class KeyedTable:
    """The table ``name`` in a store, with a unique ``key`` compared using null-safe equality.

    Rows are bucketed by ``bucket_by`` (default: the key), which must be determined by the key.
    """

    def __init__(
        self, store: Store, name: str, key: Sequence[str], bucket_by: Sequence[str] = ()
    ):
        self.store = store
        self.name = name
        self.key = tuple(key)
        self.bucket_by = tuple(bucket_by or key)
        self._bucket_count = f"{name}_buckets"

    def exists(self) -> bool:
        return self.store.has(self.name)

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the rows of ``df`` hash to."""
        return self._read(self._segments_near(df))

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, may_clash: bool = True
    ) -> None:
        """Delete the keys in ``removed``, then insert or replace the rows of ``df``.

        After the table's first write, both inputs are read several times, so materialize them.
        Pass ``may_clash=False`` to skip matching the keys of ``df`` when they cannot conflict
        with the remaining keys.
        """
        with self.store.transaction():
            if not self.store.segments(self.name):
                self.store.append(self.name, df)
                return
            lookup_cols = dict.fromkeys((*self.key, *self.bucket_by))
            affected_keys = df.select(*lookup_cols)
            if removed is not None:
                affected_keys = affected_keys.union(removed.select(*lookup_cols))
            keys_to_delete = affected_keys if may_clash or removed is None else removed
            self._rewrite(self._segments_near(affected_keys), keys_to_delete, df)

    def exchange(self, removed: DataFrame, added: DataFrame) -> None:
        """Run a cheaper ``upsert`` for rows whose keys are known to be new or in ``removed``."""
        with self.store.transaction():
            bucket_keys = removed.select(*self.bucket_by).union(
                added.select(*self.bucket_by)
            )
            self._rewrite(self._segments_near(bucket_keys), removed, added)

    def _rewrite(
        self, segments: list[Segment], removed: DataFrame, added: DataFrame
    ) -> None:
        """Rewrite the segments. Rows that stay in their bucket are copied without a shuffle."""
        all_segments = self.store.segments(self.name)
        existing_df = self._read(segments)
        is_bucketed = bool(all_segments) and all_segments[0].bucket is not None
        size_factor = 1 if segments == all_segments else _REBUCKET_FACTOR
        rebucket = not is_bucketed or self._is_overgrown(
            existing_df, size_factor * len(segments)
        )
        if rebucket:
            segments, existing_df = all_segments, self.read()
            self._choose_buckets(estimated_bytes(existing_df) + estimated_bytes(added))

        bucketed_df, unbucketed_df = exclude_keys(existing_df, removed, self.key)
        if rebucket or len(existing_df.inputFiles()) >= FILES_PER_BUCKET * len(
            segments
        ):
            bucketed_df, unbucketed_df = existing_df.limit(0), bucketed_df.union(
                unbucketed_df
            )
        unbucketed_df = unbucketed_df.union(added.select(*existing_df.columns))
        self.store.replace_buckets(
            self.name, segments, bucketed_df, unbucketed_df, self._bucket()
        )

    def _read(self, segments: list[Segment]) -> DataFrame:
        return self.store.read_segments(segments, self.store.schema(self.name))

    def _buckets(self) -> int:
        return self.store.properties[self._bucket_count]

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(self._buckets()))

    def _choose_buckets(self, size_bytes: int) -> None:
        """Size buckets to start half full, so the table must double before it is rebucketed."""
        num_buckets = min(
            MAX_BUCKETS, 2 * size_bytes // target_bucket_bytes(self.store.spark) + 1
        )
        self.store.set_properties(**{self._bucket_count: num_buckets})

    def _is_overgrown(self, df: DataFrame, num_buckets: int) -> bool:
        max_bytes = num_buckets * target_bucket_bytes(self.store.spark)
        return self._buckets() < MAX_BUCKETS and estimated_bytes(df) > max_bytes > 0

    def _segments_near(self, df: DataFrame) -> list[Segment]:
        """Return the segments that the rows of ``df`` hash to.

        The table's first write is a single segment, which the next upsert splits into buckets.
        """
        segments = self.store.segments(self.name)
        if len(segments) <= 1:
            return segments
        bucket_ids = set(df.agg(collect_set(self._bucket())).first()[0])
        return [segment for segment in segments if segment.bucket in bucket_ids]
