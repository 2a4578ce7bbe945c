"""Uniform samples of an exact size that do not depend on row order or partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright

from dimhistory.functions.draws import SeededRandom

# Samples up to this size use a top-k query. Larger ones avoid a single-task bottleneck.
TOP_K_ROWS = 1000

_RADIX_BITS = 12


def sample_rows(df: DataFrame, size: int, seed: int, id_col: str = "id") -> DataFrame:
    """Sample ``size`` rows without replacement, or return all rows if there are fewer.

    Each row gets a seeded hash of its unique ``id_col``, and the lowest hashes are selected.
    """
    row_hash = SeededRandom(seed, id_col).bits("sample")
    if size <= TOP_K_ROWS:
        return df.orderBy(row_hash).limit(size)
    return df.filter(row_hash <= _find_sample_threshold(df, row_hash, size))


def _find_sample_threshold(df: DataFrame, row_hash: Column, size: int) -> int:
    """Use radix selection to find a threshold with exactly ``size`` hashes at or below it.

    Each pass reads only the ID column and returns a histogram of at most 4,096 counts.
    """
    low, high, shift = -(2**63), 2**63 - 1, 64
    while shift:
        shift = max(0, shift - _RADIX_BITS)
        candidates_df = df.filter(row_hash.between(low, high))
        histogram_df = candidates_df.groupBy(shiftright(row_hash, shift)).count()
        for prefix, row_count in sorted(histogram_df.collect()):
            if row_count >= size:
                break
            size -= row_count
        else:
            return high
        low = prefix << shift
        high = ((prefix + 1) << shift) - 1
        if row_count == size:
            break
    return high
