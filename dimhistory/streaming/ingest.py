"""Append batches of person records to the change log as they arrive."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dimhistory.jobs.ingest import ingest_batches
from dimhistory.sources.change_log import ChangeLog
from dimhistory.streaming import deliveries


def start_ingest(
    records: DataFrame,
    log: ChangeLog,
    clock: Callable[[], datetime] = datetime.now,
    every: int | None = None,
) -> StreamingQuery:
    """Append the valid source batches to the log. A source batch must not span micro-batches.

    Micro-batch timestamps are strictly increasing, even if the clock moves backward. Otherwise
    rows could fall below the loader's watermark and never be loaded.
    """

    def append_to_log(batch_df: DataFrame) -> None:
        batch_ts = clock()
        if last_ts := log.store.properties.get("last_stamp"):
            batch_ts = max(
                batch_ts, datetime.fromisoformat(last_ts) + timedelta(microseconds=1)
            )
        ingest_batches(batch_df, log, batch_ts)
        log.store.set_properties(last_stamp=batch_ts.isoformat())

    return deliveries.start(records, log.store, append_to_log, every)
