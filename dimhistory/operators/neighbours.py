"""Find each row's nearest preceding and following rows with a lower or equal level.

This is the all-nearest-smaller-values problem (Berkman, Schieber and Vishkin, 1993). It determines
which interval becomes active again when another ends, and which rows were adjacent to a row when it
arrived, without a quadratic self-join per key. No window function expresses it, so each slice is
searched with array operations in an Arrow task. A row whose neighbour is in another slice is
shuffled to that slice and resolved there with a running maximum.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from dimhistory.functions.logic import any_of
from dimhistory.operators.folds import MaxBefore
from dimhistory.operators.slices import HOT_KEY, SLICE
from dimhistory.operators.timeline import Timeline, annotate
from dimhistory.workspace import materialize

# Maps each output column to its search direction.
_SIDES = {"lower_before": -1, "lower_after": 1}

Batches = Iterator[pa.RecordBatch]


def nearest_lower(
    timeline: Timeline,
    df: DataFrame,
    level: Column,
    value: Column,
    strictly: bool = False,
) -> DataFrame:
    """Add the ``value`` of the nearest row on each side with a lower or equal ``level``.

    The output columns are ``lower_before`` and ``lower_after``, null if there is no such row.
    ``level`` must be a non-null ``bigint``. With ``strictly``, rows of equal level are skipped.
    """
    sliced_df = timeline.sliced(df).withColumns(
        {"_level": level, "_limit": level - int(strictly), "_value": value}
    )
    slice_minima = _min_level_per_slice(sliced_df) if timeline.cuts else {}
    sliced_df = sliced_df.withColumn("_place", row_number().over(timeline.window))
    fields = list(sliced_df.schema.fields)
    for side in _SIDES:
        fields.append(StructField(side, sliced_df.schema["_value"].dataType))
        fields.append(StructField(f"{side}_slice", IntegerType()))
    result_df = sliced_df.sortWithinPartitions(
        *timeline.group, *timeline.order.sort_keys()
    ).mapInArrow(_make_sweep_function(slice_minima), StructType(fields).toNullable())
    if slice_minima:
        result_df = materialize(result_df)
        is_cross_slice = any_of(isnotnull(f"{side}_slice") for side in _SIDES)
        cross_slice_df = result_df.filter(is_cross_slice)
        for side in _SIDES:
            cross_slice_df = materialize(
                _resolve_across_slices(cross_slice_df, result_df, side)
            )
        result_df = result_df.filter(~is_cross_slice).unionByName(cross_slice_df)
    return result_df.select(*df.columns, *_SIDES)


def _min_level_per_slice(df: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Collect each hot key's slice IDs and minimum levels (at most about ``MAX_SLICES`` pairs)."""
    minima_df = (
        df.filter(isnotnull(HOT_KEY))
        .groupBy(HOT_KEY, SLICE)
        .agg(F.min("_level").alias("low"))
        .groupBy(HOT_KEY)
        .agg(sort_array(collect_list(array(SLICE, "low"))))
    )
    return {hot_key: tuple(np.array(pairs).T) for hot_key, pairs in minima_df.collect()}


def _make_sweep_function(
    slice_minima: dict[int, tuple[np.ndarray, np.ndarray]],
) -> Callable[[Batches], Batches]:
    """Build a self-contained ``mapInArrow`` function, so workers do not need this package."""

    def find_preceding(levels: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the index of the nearest preceding level at or below each row's limit, or -1.

        This is usually the adjacent row. Otherwise the search skips aligned blocks whose minimum
        exceeds the limit, first in increasing and then in decreasing power-of-two sizes.
        """
        indices = np.arange(len(levels)) - 1
        unresolved = np.flatnonzero(levels[:-1] > limits[1:]) + 1
        bounds, limits, minima = unresolved.copy(), limits[unresolved], [levels]
        while len(minima[-1]) > 1:
            minima.append(np.minimum(minima[-1][:-1:2], minima[-1][1::2]))

        def skip_blocks(power: int, aligned: np.ndarray) -> None:
            rows = np.flatnonzero(aligned & (bounds > 0))
            bounds[rows[minima[power][(bounds[rows] >> power) - 1] > limits[rows]]] -= (
                1 << power
            )

        for power in range(len(minima)):
            skip_blocks(power, (bounds & -bounds) == 1 << power)
        for power in reversed(range(len(minima))):
            skip_blocks(power, (bounds & -bounds) > 1 << power)
        indices[unresolved] = bounds - 1
        return indices

    def find_neighbours(
        table: pa.Table, group_ids: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the index of each row's neighbour within its own group, or -1."""
        order = np.arange(len(table))[::-step]
        positions = find_preceding(
            *(table[name].to_numpy()[order] for name in ("_level", "_limit"))
        )
        indices = np.where(positions < 0, -1, order[positions])[order]
        return np.where(group_ids[indices] == group_ids, indices, -1)

    def find_neighbour_slices(
        table: pa.Table, starts: np.ndarray, step: int
    ) -> np.ndarray:
        """Return each hot-key row's nearest other slice with a level within its limit, or -1."""
        target_slices = np.full(len(table), -1, dtype=np.int32)
        if not slice_minima:
            return target_slices
        limits = table["_limit"].to_numpy()
        ends = np.append(starts[1:], len(table))
        is_hot = table[HOT_KEY].is_valid().to_numpy()[starts]
        for start, end in zip(starts[is_hot], ends[is_hot]):
            slice_ids, levels = slice_minima[table[HOT_KEY][start].as_py()]
            candidates = np.flatnonzero(
                step * (slice_ids - table[SLICE][start].as_py()) > 0
            )[::step]
            offsets = np.searchsorted(
                -np.minimum.accumulate(levels[candidates]), -limits[start:end]
            )
            target_slices[start:end] = np.append(slice_ids[candidates], -1)[offsets]
        return target_slices

    def add_neighbour_columns(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        is_group_start = table["_place"].to_numpy() == 1
        for side, step in _SIDES.items():
            rows = find_neighbours(table, np.cumsum(is_group_start), step)
            slice_ids = find_neighbour_slices(
                table, np.flatnonzero(is_group_start), step
            )
            table = table.append_column(
                side, table["_value"].take(pa.array(rows, mask=rows < 0))
            )
            target_slices = pa.array(slice_ids, mask=(rows >= 0) | (slice_ids < 0))
            table = table.append_column(f"{side}_slice", target_slices)
        return table.to_batches()

    def process_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            starts = np.flatnonzero(batch["_place"].to_numpy() == 1)
            if len(starts):
                yield from add_neighbour_columns([*buffer, batch.slice(0, starts[-1])])
                buffer, batch = [], batch.slice(starts[-1])
            buffer.append(batch)
        if buffer:
            yield from add_neighbour_columns(buffer)

    return process_partition


def _resolve_across_slices(
    df: DataFrame, slice_results_df: DataFrame, side: str
) -> DataFrame:
    """Populate ``side`` for rows whose neighbour is in another slice, given by ``{side}_slice``."""
    (opposite_side,) = set(_SIDES) - {side}
    target_slice = col(f"{side}_slice")
    origin = struct(SLICE, "_place").alias("_origin")
    proximity = (col("_place") * -_SIDES[side]).alias("nearness")
    # A row with a lower one between it and the slice boundary cannot be a cross-slice neighbour.
    candidates_df = slice_results_df.filter(
        isnotnull(HOT_KEY) & isnull(opposite_side)
    ).select(
        struct(HOT_KEY, SLICE).alias("_meeting"),
        col("_level").alias("_height"),
        lit(False).alias("_asks"),
        origin,
        struct(proximity, "_value").alias("_offer"),
    )
    probes_df = df.filter(target_slice.isNotNull()).select(
        struct(HOT_KEY, target_slice.alias(SLICE)).alias("_meeting"),
        col("_limit").alias("_height"),
        lit(True).alias("_asks"),
        origin,
        struct(*df.columns).alias("_row"),
    )
    combined_df = annotate(
        candidates_df.unionByName(probes_df, allowMissingColumns=True),
        ["_meeting"],
        ["_height", "_asks", "_origin"],
        _best=MaxBefore("_offer"),
    )
    resolved_df = (
        combined_df.filter("_asks")
        .select("_row.*", "_best")
        .withColumn(side, col("_best._value"))
    )
    return df.filter(target_slice.isNull()).unionByName(resolved_df.drop("_best"))
