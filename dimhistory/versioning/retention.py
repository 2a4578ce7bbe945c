"""Data retention: log compaction, version archiving and personal data erasure."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, max_by, struct, trunc, when

from dimhistory.functions.logic import is_true
from dimhistory.functions.times import day_of, instant
from dimhistory.operators.keyed import lookup_join
from dimhistory.spec import DimensionSpec


def get_last_loaded_ids(
    log: DataFrame, watermark: datetime, spec: DimensionSpec
) -> DataFrame:
    """Return the ``id`` of each key's latest row at or below the watermark.

    Null keys are treated as one group.
    """
    loaded = log.filter(col(spec.sequence) <= instant(watermark))
    latest_id = max_by("id", struct(*spec.order)).alias("id")
    return loaded.groupBy(*spec.key).agg(latest_id).select("id")


def split_log_for_compaction(
    log: DataFrame, last_loaded: DataFrame, watermark: datetime, spec: DimensionSpec
) -> tuple[DataFrame, DataFrame]:
    """Split the log into rows to retain, with a ``pending`` flag, and rows that can be removed."""
    pending = is_true(col(spec.sequence) > instant(watermark))
    older = log.filter(~pending)
    retained = log.filter(pending).unionByName(
        older.join(last_loaded, "id", "left_semi")
    )
    return retained.withColumn("pending", pending), older.join(
        last_loaded, "id", "left_anti"
    )


def with_archive_month(
    dimension: DataFrame, closed_before: datetime, spec: DimensionSpec
) -> DataFrame:
    """Add ``archive_month``: the month a version was closed, or null if it cannot be archived.

    A version can be archived if it was closed before ``closed_before`` and its key has a newer
    current version. The live table thus keeps every key and its watermark, so loads are unaffected.
    """
    latest_current = (
        dimension.filter("is_actual")
        .groupBy(*spec.key)
        .agg(F.max(spec.sequence).alias("_newest"))
    )
    is_archivable = (
        ~col("is_actual")
        & (col("actual_to") < instant(closed_before))
        & (col(spec.sequence) < col("_newest"))
    )
    month = when(is_archivable, trunc(day_of("actual_to"), "month"))
    return lookup_join(dimension, latest_current, spec.key).select(
        *dimension.columns, month.alias("archive_month")
    )


def flag_erased_rows(df: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Add an ``erased`` flag for rows whose key matches an erasure request, ignoring case."""
    subject = lower(key).alias("_subject")
    subjects = requests.select(subject, lit(True).alias("_requested")).distinct()
    return lookup_join(df.select("*", subject), subjects, ["_subject"]).select(
        *df.columns, is_true("_requested").alias("erased")
    )


def redact_erased_rows(
    flagged: DataFrame, replacements: Mapping[str, str | None]
) -> DataFrame:
    """Overwrite personal data in ``erased`` rows with ``replacements``, then drop the flag."""
    redacted_cols = {
        name: when(col("erased"), lit(replacement)).otherwise(col(name))
        for name, replacement in replacements.items()
    }
    return flagged.withColumns(redacted_cols).drop("erased")


def erasure_receipts(
    requests: DataFrame, key: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each erasure request with its matching row counts, in one column per table."""
    subject = lower(key).alias("_subject")
    receipts = requests.select("*", subject)
    for name, table in tables.items():
        erased = flag_erased_rows(table.select(key), requests, key).filter("erased")
        counts = erased.groupBy(subject).agg(count("*").alias(name))
        receipts = lookup_join(receipts, counts, ["_subject"])
    return receipts.drop("_subject").fillna(0, list(tables))
