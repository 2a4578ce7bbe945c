"""Maintenance jobs for change logs and dimensions. Removed rows are committed to side tables."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from dimhistory.sources.change_log import ChangeLog
from dimhistory.sources.dimension import Dimension
from dimhistory.sources.side_tables import (
    ARCHIVE,
    ERASURE_RECEIPTS,
    QUARANTINE,
    QUARANTINED_LINES,
    REFUSED_RECORDS,
    ROLLED_BACK,
    STAGED,
)
from dimhistory.sources.store import Store
from dimhistory.streaming import deliveries
from dimhistory.versioning import corrections, retention
from dimhistory.workspace import materialize, scratch_scope


def compact_log(log: ChangeLog, watermark: datetime) -> DataFrame:
    """Archive rows that loads no longer need and return the rest with a ``pending`` flag."""
    with scratch_scope(log.spark), log.store.transaction():
        log_df = log.read()
        last_loaded = materialize(
            retention.get_last_loaded_ids(log_df, watermark, log.spec)
        )
        retained, archived = retention.split_log_for_compaction(
            log_df, last_loaded, watermark, log.spec
        )
        log.store.append(ARCHIVE, archived)
        return log.replace(retained)


def roll_back(dimension: Dimension, as_of: datetime) -> DataFrame:
    """Roll back a dimension and its watermark to ``as_of`` and return it with a ``reopened`` flag.

    Polls and deliveries already recorded as processed would never reload the removed versions, so
    the same commit resets that state. A resumed streaming loader rereads its folder from the start.
    """
    store, spec = dimension.store, dimension.spec
    with store.transaction():
        versions = dimension.read()
        store.append(
            ROLLED_BACK, versions.filter(corrections.is_loaded_after(as_of, spec))
        )
        store.set_properties(last_poll=None)
        store.drop(STAGED)
        deliveries.reset_checkpoint(store)
        return dimension.replace(corrections.roll_back(versions, as_of, spec))


def repair(dimension: Dimension) -> DataFrame:
    """Repair a manually edited dimension and return it with a ``repaired`` flag."""
    store, spec = dimension.store, dimension.spec
    with scratch_scope(store.spark), store.transaction():
        versions = dimension.read()
        repaired = dimension.replace(corrections.repair(versions, spec))
        store.append(
            QUARANTINE, corrections.get_rows_removed_by_repair(versions, repaired, spec)
        )
    return repaired


def overwrite_carried(log: DataFrame, dimension: Dimension, column: str) -> DataFrame:
    """Apply the log's corrections to an SCD Type 1 column and return the flagged versions."""
    with dimension.store.transaction():
        return dimension.replace(
            corrections.overwrite_type1_column(
                log, dimension.read(), column, dimension.spec
            )
        )


def archive_versions(dimension: Dimension, closed_before: datetime) -> None:
    """Move old closed versions to an archive table partitioned by month."""
    with scratch_scope(dimension.store.spark), dimension.store.transaction():
        versions = retention.with_archive_month(
            dimension.read(), closed_before, dimension.spec
        )
        versions, should_archive = materialize(versions), isnotnull("archive_month")
        dimension.store.append(
            ARCHIVE, versions.filter(should_archive), partition_by="archive_month"
        )
        dimension.replace(versions.filter(~should_archive).drop("archive_month"))


def erase(
    requests: DataFrame,
    log: ChangeLog,
    dimension: Dimension,
    redactions: Mapping[str, str | None],
) -> DataFrame:
    """Delete the requested keys from a log, redact them in a dimension and return the receipts.

    Ids, validity intervals and the watermark are unchanged. The log is erased first so that an
    intervening load cannot restore erased values. The receipts are committed last, together with
    the dimension. Side tables containing the key are handled the same way. Files from earlier
    commits retain the old values until the folders listed by ``Store.unlisted_folders`` are purged.
    """
    (key,) = dimension.spec.key

    def drop_erased(df: DataFrame) -> DataFrame:
        return (
            retention.flag_erased_rows(df, requests, key)
            .filter(~col("erased"))
            .drop("erased")
        )

    def redact_erased(df: DataFrame) -> DataFrame:
        return retention.redact_erased_rows(
            retention.flag_erased_rows(df, requests, key), redactions
        )

    before_erasure = {"log_rows": log.read(), "dimension_rows": dimension.read()}
    with log.store.transaction():
        log.replace(drop_erased(log.read()))
        _rewrite(log.store, [ARCHIVE, REFUSED_RECORDS, QUARANTINED_LINES], drop_erased)

    store = dimension.store
    with store.transaction():
        dimension.replace(redact_erased(dimension.read()))
        _rewrite(store, [ARCHIVE, ROLLED_BACK, QUARANTINE], redact_erased)
        _rewrite(store, [STAGED], drop_erased)
        receipts = retention.erasure_receipts(requests, key, before_erasure)
        if store.has(ERASURE_RECEIPTS):
            receipts = receipts.join(
                store.read(ERASURE_RECEIPTS), "request_id", "left_anti"
            )
        store.append(ERASURE_RECEIPTS, receipts)
    return store.read(ERASURE_RECEIPTS)


def _rewrite(
    store: Store, tables: list[str], transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite each non-empty table with ``transform``, preserving its partitioning."""
    for table in tables:
        if segments := store.segments(table):
            store.replace(table, transform(store.read(table)), segments[0].partition_by)
