"""Select the change log rows to stage for the next load cycle."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from dimhistory.functions.logic import filled
from dimhistory.functions.times import instant
from dimhistory.operators.keyed import latest_per_key
from dimhistory.spec import MIN_WATERMARK, DimensionSpec


def watermark_expr(spec: DimensionSpec) -> Column:
    """Return an aggregate expression for a dimension's watermark."""
    return coalesce(F.max(spec.sequence), instant(MIN_WATERMARK))


def get_high_water_mark(dimension: DataFrame, spec: DimensionSpec) -> datetime:
    """Return the maximum sequence of all versions, current or not, or ``MIN_WATERMARK`` if none.

    The value is collected to the driver so that filters on it support partition pruning and
    predicate pushdown to a database.
    """
    return dimension.agg(watermark_expr(spec)).first()[0]


def filter_above_watermark(
    log: DataFrame, watermark: datetime, spec: DimensionSpec
) -> DataFrame:
    """Return the rows strictly above the watermark.

    All keys share one watermark, so late-arriving rows are skipped.
    """
    return log.filter(col(spec.sequence) > instant(watermark))


def has_valid_key_and_sequence(
    spec: DimensionSpec, above: datetime = MIN_WATERMARK
) -> Column:
    """Return a predicate for rows with no null key column and a sequence later than ``above``."""
    return filled(*spec.key, spec.sequence) & (col(spec.sequence) > instant(above))


def filter_valid_rows(
    log: DataFrame, spec: DimensionSpec, above: datetime = MIN_WATERMARK
) -> DataFrame:
    """Return the rows that satisfy ``has_valid_key_and_sequence``."""
    return log.filter(has_valid_key_and_sequence(spec, above))


def get_latest_above_watermark(
    log: DataFrame, watermark: datetime, spec: DimensionSpec
) -> DataFrame:
    """Return the payload and tie-break columns of each key's latest row above the watermark."""
    columns = [
        name for name in log.columns if name in spec.payload or name in spec.tie_break
    ]
    return latest_per_key(
        filter_above_watermark(log.select(*columns), watermark, spec),
        spec.key,
        spec.order,
    )


def stage_batch(log: DataFrame, watermark: datetime, spec: DimensionSpec) -> DataFrame:
    """Build a cycle's staging table from the payload of each key's latest row above the watermark.

    Earlier rows for a key produce no version, so the history depends on batch boundaries.
    """
    return get_latest_above_watermark(log, watermark, spec).select(
        *spec.payload_in(log.columns)
    )
