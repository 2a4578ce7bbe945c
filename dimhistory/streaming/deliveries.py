"""Read a landing directory as a stream and commit each micro-batch (delivery) exactly once."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from dimhistory.sources.store import Store
from dimhistory.workspace import scratch_scope

BatchHandler = Callable[[DataFrame], None]

# These streams have no watermark, so their state never expires and must be stored on disk.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_stream_start_lock = threading.Lock()


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a directory. The files found by one trigger form a micro-batch."""
    return spark.readStream.schema(schema).parquet(folder)


def with_trigger(writer: DataStreamWriter, every: int | None) -> DataStreamWriter:
    """Trigger at intervals of ``every`` seconds, or process the available data and stop if None."""
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{every} seconds")


def commit_once(
    store: Store, handle: BatchHandler, delivery: DataFrame, number: int
) -> None:
    """Commit the writes made by ``handle`` atomically with the batch id, ``number``.

    Spark replays a micro-batch if it stopped before checkpointing its completion. The stored batch
    id identifies such replays, making the write idempotent.
    """
    with scratch_scope(store.spark), store.transaction():
        if number <= store.properties.get("delivery", -1):
            # Upstream stateful operators commit their state only if the batch is consumed.
            delivery.write.format("noop").mode("append").save()
            return
        handle(delivery)
        store.set_properties(delivery=number)


def start(
    stream: DataFrame, store: Store, handle: BatchHandler, every: int | None
) -> StreamingQuery:
    """Run ``handle`` on each micro-batch, checkpointing in the store so the two stay in sync."""
    checkpoint = _get_checkpoint_name(store)

    def handle_if_current(batch_df: DataFrame) -> None:
        if _get_checkpoint_name(store) != checkpoint:
            raise RuntimeError(
                "the store was taken back while this stream ran; start it again"
            )
        handle(batch_df)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder.root}/{checkpoint}")
        .foreachBatch(
            lambda df, number: commit_once(store, handle_if_current, df, number)
        )
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return with_trigger(writer, every).start()


def reset_checkpoint(store: Store) -> None:
    """Reset the batch id and switch to a new checkpoint so the next query reprocesses all input."""
    store.set_properties(checkpoint=f"checkpoint-{store.version + 1}", delivery=-1)


def _get_checkpoint_name(store: Store) -> str:
    return store.properties.get("checkpoint", "checkpoint")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in the block, unless a state store provider is configured."""
    with _stream_start_lock:
        if spark.conf.get(STATE_STORE_SETTING, None):
            yield
            return
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            spark.conf.unset(STATE_STORE_SETTING)
