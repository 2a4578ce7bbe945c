"""Removal of boilerplate lines shared by many documents, such as menus, footers and licence notices.

Line hashes are counted incrementally in LSM-style levels of sorted runs, so counting a new batch
never requires rescanning the existing corpus.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from dimhistory.files import Folder
from dimhistory.functions.logic import let
from dimhistory.llm.batches import map_batches
from dimhistory.llm.documents import (
    row_key,
    text_bytes,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from dimhistory.llm.salting import salted_join
from dimhistory.operators.sizing import shuffle_partitions
from dimhistory.workspace import new_scratch_path

# A level that reaches this many runs is compacted into one run at the next level.
RUNS_PER_LEVEL = 3

_RUN_SCHEMA = "hash binary, documents long"


class LineFrequencyStore:
    """A single-writer, directory-backed store of each line's document frequency.

    A run is a Parquet dataset bucketed and sorted by hash. All runs share the same bucketing, so
    they are not shuffled when merged with each other or with a batch. A numbered manifest lists
    the runs at each level and is published last, so each batch commits atomically. Runs not listed
    in the latest manifest can be purged.
    """

    def __init__(self, spark: SparkSession, path: str, min_documents: int = 10):
        self.spark = spark
        self.min_documents = min_documents
        self._folder = Folder(spark, path)
        self.last_batch = -1
        self.levels = []
        self._buckets = shuffle_partitions(spark)
        manifest_files = [
            name
            for name in self._folder.children("manifests")
            if name.endswith(".json")
        ]
        if manifest_files:
            manifest = json.loads(
                self._folder.read_text(f"manifests/{manifest_files[-1]}")
            )
            if manifest["min_documents"] != min_documents:
                raise ValueError(
                    f"{path} counts up to {manifest['min_documents']} documents"
                )
            self.last_batch = manifest["batch"]
            self.levels = manifest["levels"]
            self._buckets = manifest["buckets"]

    def add(self, hashed_df: DataFrame, batch_id: int) -> None:
        """Count a batch of ``hash_lines`` output. Batch ids must increase; replays are ignored.

        Lines that are already frequent in an existing run need no further counting, so a
        sort-merge anti join removes them. The remaining counts are written as a new run.
        """
        if batch_id <= self.last_batch:
            return
        distinct_hashes = array_distinct(array_compact("hashes"))
        counts_df = (
            hashed_df.select(explode(distinct_hashes).alias("hash"))
            .groupBy("hash")
            .count()
        )
        frequent_df = self._read(*chain(*self.levels)).filter(self._is_frequent())
        run_id = self._write(
            counts_df.join(frequent_df.hint("merge"), "hash", "left_anti")
        )
        levels = self._with_run(self.levels, run_id)
        manifest = {
            "batch": batch_id,
            "levels": levels,
            "buckets": self._buckets,
            "min_documents": self.min_documents,
        }
        self._folder.publish_text(
            f"manifests/{batch_id:012}.json", json.dumps(manifest)
        )
        self.last_batch, self.levels = batch_id, levels

    def frequent(self) -> DataFrame:
        """Return the ``hash`` of each line seen in at least ``min_documents`` documents so far."""
        return (
            self._merged(*chain(*self.levels))
            .filter(self._is_frequent())
            .select("hash")
        )

    def _is_frequent(self) -> Column:
        return col("documents") >= self.min_documents

    def _with_run(self, levels: list[list[str]], run_id: str) -> list[list[str]]:
        """Return the levels with the run added to the lowest, cascading compaction as needed."""
        lowest, *higher = levels or [[]]
        if len(lowest) + 1 < RUNS_PER_LEVEL:
            return [[*lowest, run_id], *higher]
        return [[], *self._with_run(higher, self._write(self._merged(*lowest, run_id)))]

    def _merged(self, *run_ids: str) -> DataFrame:
        return (
            self._read(*run_ids)
            .groupBy("hash")
            .agg(F.sum("documents").alias("documents"))
        )

    def _write(self, counts_df: DataFrame) -> str:
        run_id = uuid.uuid4().hex
        bucketed_df = counts_df.toDF("hash", "documents").repartition(
            self._buckets, "hash"
        )
        with self._external_table(run_id) as (table, location):
            writer = bucketed_df.write.bucketBy(self._buckets, "hash").sortBy("hash")
            writer.saveAsTable(table, format="parquet", path=location)
        return run_id

    def _read(self, *run_ids: str) -> DataFrame:
        if not run_ids:
            return self.spark.createDataFrame([], _RUN_SCHEMA).filter(lit(False))
        # Spark 4.1 treats a union of bucketed scans as bucketed, but only aligns the buckets if
        # the scans produce rows rather than columnar batches. The filter forces row output.
        return reduce(
            DataFrame.union,
            (self._open(run_id).filter("documents > 0") for run_id in run_ids),
        )

    def _open(self, run_id: str) -> DataFrame:
        with self._external_table(run_id) as (table, location):
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (hash) "
                f"SORTED BY (hash) INTO {self._buckets} BUCKETS LOCATION {{location}}",
                location=location,
            )
            return self.spark.table(table)

    @contextmanager
    def _external_table(self, run_id: str) -> Iterator[tuple[str, str]]:
        """Yield a temporary table name and the run's location, as bucketing needs a catalog table."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table, f"{self._folder.address()}/runs/{run_id}"
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def remove_frequent_lines(
    docs: DataFrame, min_documents: int = 10, num_batches: int = 4
) -> DataFrame:
    """Remove every line that appears in at least ``min_documents`` documents.

    Returns all rows with the remaining lines in ``text``, the original line count in ``n_lines``,
    and ``n_dropped``. Lines are counted in ``num_batches`` batches, which does not affect the result.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing ASCII.
    Blank lines are always kept. Null or empty text counts as one blank line and is returned
    unchanged. Every row counts as a document, including duplicates and rows with null ids. Empty
    input returns no rows.
    """
    spark = docs.sparkSession
    path = new_scratch_path(docs.sparkSession)
    batched_df = hash_lines(docs).withColumn(
        "batch", pmod(F.hash("key"), lit(num_batches))
    )
    batched_df.write.partitionBy("batch").parquet(f"{path}/lines")
    hashed_df = spark.read.schema(batched_df.schema).parquet(f"{path}/lines")
    store = LineFrequencyStore(spark, path, min_documents)
    for batch_id in range(num_batches):
        store.add(hashed_df.filter(col("batch") == batch_id), batch_id)
    return strip_lines(docs, hashed_df, store)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and ``hashes``: a 128-bit hash per line, or null for blank lines."""

    def hash_batch(batch: pa.RecordBatch):
        normalized_docs = (
            map(bytes.strip, text.lower().split(b"\n"))
            for text in batch["text"].to_pylist()
        )
        line_hashes = [
            [xxhash.xxh3_128_digest(line) if line else None for line in lines]
            for lines in normalized_docs
        ]
        return batch["key"], line_hashes

    return map_batches(
        docs.select(row_key().alias("key"), text_bytes().alias("text")),
        hash_batch,
        "key struct<doc_id: long, text_hash: long>, hashes array<binary>",
    )


def strip_lines(
    docs: DataFrame, hashed_df: DataFrame, store: LineFrequencyStore
) -> DataFrame:
    """Remove lines that are frequent in ``store``. ``hashed_df`` is the stored ``hash_lines`` output."""
    lines_df = hashed_df.select(
        "key", posexplode("hashes").alias("line", "hash")
    ).dropna(subset="hash")
    frequent_df = salted_join(lines_df, store.frequent(), ["hash"], "key", "left_semi")
    dropped_lines_df = frequent_df.groupBy("key").agg(
        collect_set("line").alias("dropped")
    )
    keyed_df = wrap_row(docs).withColumn("key", row_key("row.doc_id", "row.text"))

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    all_lines = split(text_or_empty("row.text"), "\n")
    return unwrap_row(
        keyed_df.join(dropped_lines_df, "key", "left"),
        text=when(isnull("dropped"), col("row.text")).otherwise(
            let(all_lines, join_remaining_lines)
        ),
        n_lines=size(all_lines).cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )
