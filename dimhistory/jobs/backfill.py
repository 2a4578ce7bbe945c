"""Loads outside the regular cycle: full rebuilds, catch-up after downtime and extract merges."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dimhistory.functions.times import instant
from dimhistory.jobs.loader import create_if_absent
from dimhistory.sources.dimension import Dimension
from dimhistory.sources.keyed_table import KeyedTable
from dimhistory.sources.store import Store
from dimhistory.spec import DimensionSpec
from dimhistory.versioning import history
from dimhistory.versioning.extracts import plan_extract_merge
from dimhistory.versioning.staging import (
    get_high_water_mark,
    has_valid_key_and_sequence,
)
from dimhistory.versioning.upserts import plan_upserts
from dimhistory.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

# Tables that ``splice_late_rows`` writes.
SPLICED_HISTORY = "spliced_history"
EXCLUDED_VERSIONS = "left_out"


def rebuild(log: DataFrame, dimension: Dimension) -> int:
    """Rebuild a dimension from the full history of a log.

    Returns the number of log rows with an invalid key or sequence timestamp.
    """
    num_invalid = log.filter(~has_valid_key_and_sequence(dimension.spec)).count()
    with scratch_scope(log.sparkSession), dimension.store.transaction():
        dimension.replace(history.build_full_history(log, dimension.spec))
        dimension.store.set_note(unusable_rows=num_invalid)
    logger.info(
        "rebuilt %d versions; %d log rows were unusable",
        dimension.state().rows,
        num_invalid,
    )
    return num_invalid


def catch_up(log: DataFrame, dimension: Dimension) -> int:
    """Merge every pending change, unlike a regular cycle, which takes only the latest per key.

    Returns the number of versions added.
    """
    with scratch_scope(log.sparkSession), dimension.store.transaction():
        create_if_absent(dimension, log)
        versions = dimension.read_current()
        state = dimension.state()
        changes = history.plan_catch_up(
            log, versions, dimension.spec, state.mark, state.last_id
        )
        return dimension.apply(changes).total


def merge_extract(
    extract: DataFrame,
    dimension: Dimension,
    extracted_at: datetime,
    dedup_order: Sequence[str],
) -> int:
    """Merge a full extract into a dimension and return the number of versions added.

    The merge is idempotent.
    """
    spec = dimension.spec
    with scratch_scope(extract.sparkSession), dimension.store.transaction():
        create_if_absent(
            dimension, extract.withColumn(spec.sequence, instant(extracted_at))
        )
        versions = dimension.read_current()
        last_id = dimension.state().last_id
        changes = plan_extract_merge(
            extract, versions, spec, extracted_at, dedup_order, last_id
        )
        return dimension.apply(changes).total


def splice_late_rows(
    log: DataFrame, versions: DataFrame, spec: DimensionSpec, store: Store
) -> DataFrame:
    """Backfill skipped changes into the history, then store and return the result.

    Versions excluded from the corrected history are written to a separate table in the same commit.
    """
    watermark = get_high_water_mark(versions, spec)
    with scratch_scope(store.spark), store.transaction():
        corrected = history.backfill_late_rows(log, versions, spec, watermark)
        stored_history = store.replace(SPLICED_HISTORY, corrected)
        retained_ids = stored_history.select(col("version_id").alias("id")).dropna()
        store.replace(EXCLUDED_VERSIONS, versions.join(retained_ids, "id", "left_anti"))
    return stored_history


def upsert_latest(log: DataFrame, target: KeyedTable, spec: DimensionSpec) -> DataFrame:
    """Upsert each key's latest image in one commit. Returns the written rows with their outcome."""
    with target.store.transaction():
        upserts = materialize(plan_upserts(log, target.read(), spec))
        target.upsert(upserts.drop("outcome"))
    return upserts
