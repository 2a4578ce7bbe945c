"""Run the dimension loader as a long-running streaming job."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dimhistory.files import ScratchFolder
from dimhistory.jobs.loader import (
    create_if_absent,
    load_pending,
    load_staged,
    record,
    staged_counts,
)
from dimhistory.sources.change_log import ChangeLog
from dimhistory.sources.dimension import Dimension
from dimhistory.sources.side_tables import STAGED
from dimhistory.streaming import deliveries
from dimhistory.versioning.staging import get_latest_above_watermark
from dimhistory.workspace import get_shared_folder

# Interval between load cycles, in seconds.
POLL_SECONDS = 40


def start_loader(
    log: DataFrame, dimension: Dimension, every: int | None = None
) -> StreamingQuery:
    """Start a query that runs one load cycle per micro-batch of a streaming change log.

    A stream emits each row only once, but an unchanged row above the watermark must still take
    precedence over older, late-arriving rows. Staged rows are therefore persisted and unioned
    with the next micro-batch.
    """
    store, spec = dimension.store, dimension.spec
    create_if_absent(dimension, log)

    def process_batch(batch: DataFrame) -> None:
        if store.has(STAGED):
            previous_staged = store.read(STAGED)
            batch = previous_staged.unionByName(batch.select(*previous_staged.columns))
        latest = get_latest_above_watermark(batch, dimension.state().mark, spec)
        store.create(STAGED, latest.schema)
        counts = store.append(STAGED, latest, **staged_counts(spec)).figures
        staged = store.read(STAGED).select(*spec.payload_in(log.columns))
        record(load_staged(staged, dimension, counts), dimension)

    return deliveries.start(log, store, process_batch, every)


@contextmanager
def follow(
    log: ChangeLog, dimension: Dimension, every: int = POLL_SECONDS
) -> Iterator[StreamingQuery]:
    """Poll and load a stored change log that another job appends to, until the context exits.

    Every trigger polls and records a report, even if the log has no new rows. Progress is tracked
    entirely in the dimension. On exit, any in-flight cycle finishes and the remaining pending rows
    are loaded.
    """
    load_lock = threading.Lock()
    stop_event = threading.Event()

    def poll(_batch: DataFrame, _batch_id: int) -> None:
        with load_lock:
            if not stop_event.is_set():
                load_pending(log, dimension)

    ticks = log.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    checkpoint = ScratchFolder(log.spark, get_shared_folder(log.spark))
    writer = ticks.writeStream.foreachBatch(poll).option(
        "checkpointLocation", checkpoint.root
    )
    query = deliveries.with_trigger(writer, every).start()
    try:
        yield query
    finally:
        with load_lock:
            stop_event.set()
        error = query.exception()
        query.stop()
        checkpoint.remove()
    if error:
        raise error
    load_pending(log, dimension)


def await_poll(query: StreamingQuery, since: datetime) -> None:
    """Block until a ``follow`` query completes a poll started at or after ``since``, or terminates.

    ``since`` must be timezone-aware.
    """
    while (
        not (poll := query.lastProgress)
        or datetime.fromisoformat(poll.timestamp) < since
    ):
        if query.awaitTermination(0.2):
            return
