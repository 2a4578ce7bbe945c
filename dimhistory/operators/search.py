"""Binary search in a sorted array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, lit, when


def search_sorted(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, max_len: int
) -> DataFrame:
    """Add ``output_col`` with the number of elements in ``sorted_array`` at or below ``value``.

    The array must be ascending and have at most ``max_len`` elements. The search is a single
    ``aggregate`` over the bits of the result. With one projection per bit, the expression would
    triple in size at each one wherever the optimizer traces a join key back through it.
    """

    def advance(position: Column, stride: Column) -> Column:
        can_advance = get(sorted_array, position + stride - 1) <= value
        return when(can_advance, position + stride).otherwise(position)

    strides = lit([2**bit for bit in reversed(range(max_len.bit_length()))]).cast(
        "array<int>"
    )
    insertion_point = aggregate(strides, lit(0), advance)
    return df.withColumn(
        output_col, when(sorted_array.isNull(), 0).otherwise(insertion_point)
    )
