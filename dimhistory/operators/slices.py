"""Split the rows of hot keys into ordered slices of bounded size.

Sampling identifies the keys that are too large for one task and picks boundaries along their sort
order. Results are exact for any boundaries; the sample only affects how balanced the slices are.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
)

from dimhistory.operators.search import search_sorted
from dimhistory.operators.sizing import (
    MIN_SLICES_TO_SPLIT,
    is_small,
    shuffle_partitions,
    min_rows_per_slice,
    max_rows_per_task,
)
from dimhistory.workspace import materialize

# Beyond this limit, slice size increases instead of slice count. This bounds the sample and all
# hot-key metadata that is broadcast or collected, regardless of table size.
MAX_SLICES = 250_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 40

# Columns added by ``SliceBoundaries.assign``: hot key ID (null for other keys) and slice ID.
HOT_KEY = "_hot_key"
SLICE = "_slice"


@dataclass(frozen=True)
class SliceBoundaries:
    """The sorted slice boundaries of each hot key."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    table: DataFrame
    most_per_key: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``HOT_KEY`` and ``SLICE`` (the count of the key's boundaries at or below the row)."""
        # Struct equality treats null fields as equal, so a null key can also be a hot key.
        joined_df = df.join(
            broadcast(self.table), struct(*self.key) == col("_key"), "left"
        )
        sort_key = struct(*self.order)
        sliced_df = search_sorted(
            joined_df, SLICE, col("_cuts"), sort_key, self.most_per_key
        )
        return sliced_df.select(*df.columns, HOT_KEY, SLICE)


def find_cuts(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> SliceBoundaries | None:
    """Compute slice boundaries for a DataFrame's hot keys, or return None if it has none.

    A key is hot if it has more rows than an average shuffle partition and fills several slices.
    """
    spark = df.sparkSession
    if is_small(df) or (row_count := df.count()) <= max_rows_per_task(spark):
        return None
    num_partitions = shuffle_partitions(spark)
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)
    rows_per_slice = max(min_rows_per_slice(spark), row_count // num_slices + 1)
    min_boundaries = max(
        MIN_SLICES_TO_SPLIT, row_count // num_partitions // rows_per_slice
    )

    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    points_df = df.select(
        struct(*key_cols).alias("_key"), struct(*order_by).alias("_point")
    )
    boundaries_df = materialize(
        points_df.sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "_rank", row_number().over(Window.partitionBy("_key").orderBy("_point"))
        )
        .filter(col("_rank") % samples_per_slice == 0)
        .groupBy("_key")
        .agg(sort_array(collect_list("_point")).alias("_cuts"))
        .filter(size("_cuts") >= min_boundaries)
        .withColumn(HOT_KEY, monotonically_increasing_id())
    )
    max_per_key = boundaries_df.agg(F.max(size("_cuts"))).first()[0]
    return (
        SliceBoundaries(tuple(key_cols), tuple(order_by), boundaries_df, max_per_key)
        if max_per_key
        else None
    )
