"""Operators on intervals and numeric ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from dimhistory.functions.logic import is_true
from dimhistory.operators.folds import LastBefore, MaxBefore
from dimhistory.operators.timeline import Timeline

_RANGE_CHUNK_SIZE = 1024


def label_islands(
    df: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end: Column,
    tiebreak_cols: Sequence[str],
    touching: bool = True,
) -> DataFrame:
    """Group each key's connected intervals and add the group's earliest start as ``island``.

    Intervals are connected, directly or transitively, if they overlap. With ``touching``, they are
    also connected if one starts where another ends. ``end`` must not be null.
    """
    timeline = Timeline(df, key_cols, [start_col, *tiebreak_cols])
    with_max_end_df = timeline.annotate(timeline.sliced(df), _reach=MaxBefore(end))
    start = col(start_col)
    prev_max_end = col("_reach")
    connected = is_true(start <= prev_max_end if touching else start < prev_max_end)
    labelled_df = timeline.annotate(
        with_max_end_df, _opened=LastBefore(when(~connected, start))
    )
    island = when(connected, col("_opened")).otherwise(start)
    return labelled_df.select(*df.columns, island.alias("island"))


def explode_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``start_col`` to ``end_col`` inclusive, dropping empty ranges.

    Long ranges are first split into chunks and repartitioned, so that no single array or task has
    to hold an entire range.
    """
    chunks_df = df.filter(col(start_col) <= col(end_col)).withColumn(
        "_run", explode(sequence(start_col, end_col, lit(_RANGE_CHUNK_SIZE)))
    )
    numbers = sequence("_run", least(end_col, col("_run") + (_RANGE_CHUNK_SIZE - 1)))
    return chunks_df.repartition(*chunks_df.columns).select(
        *df.columns, explode(numbers).alias(output_col)
    )
