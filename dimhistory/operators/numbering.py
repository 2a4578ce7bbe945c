"""Consecutive, globally ordered row numbers without an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from dimhistory.operators.sizing import is_small, max_rows_per_task
from dimhistory.workspace import materialize

# monotonically_increasing_id uses this many low bits for the row offset, below the partition ID.
_PARTITION_SHIFT = 33


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    max_rows: int | None = None,
) -> DataFrame:
    """Prepend a row number column that begins at ``start`` and follows ``order_by``.

    Rows are range-partitioned and sorted, and each partition is offset by the total row count of
    the preceding ones. If ``order_by`` is unique, the numbers are independent of partitioning and
    retries. ``max_rows`` is a known upper bound on the row count; counting is skipped if all rows
    fit in one partition.
    """
    fits_one_partition = (
        is_small(df)
        if max_rows is None
        else max_rows <= max_rows_per_task(df.sparkSession)
    )
    monotonic_id = monotonically_increasing_id()
    if fits_one_partition:
        sorted_df = df.repartitionByRange(1, *order_by).sortWithinPartitions(*order_by)
        return sorted_df.select((monotonic_id + start).alias(output_col), "*")

    # Range boundaries are sampled, so the partitions must be materialized before they are counted.
    sorted_df = materialize(df.orderBy(*order_by).withColumn("_slot", monotonic_id))
    partition_id = shiftright("_slot", _PARTITION_SHIFT).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=start
    )
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    row_number = get(offset_array, partition_id) + col("_slot") % 2**_PARTITION_SHIFT
    return sorted_df.select(row_number.alias(output_col), *df.columns)
