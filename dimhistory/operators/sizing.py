"""DataFrame size estimates and per-task row limits for a single key or sorted range."""

from pyspark.sql import DataFrame, SparkSession

from dimhistory.workspace import materialize

SLICE_ROWS_SETTING = "spark.dimhistory.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Data is only split if it fills at least this many slices.
MIN_SLICES_TO_SPLIT = 2

_STORED_ROW_BYTES = 64
_PREFILTER_SIZE_RATIO = 8
_SLICES_PER_BUCKET = 10


def min_rows_per_slice(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice of a hot key."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows processed in one task without splitting."""
    return MIN_SLICES_TO_SPLIT * min_rows_per_slice(spark)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, with a minimum of one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan broadcast joins, without running a job.

    It is based on file sizes and ignores filter selectivity, so it tends to overestimate.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is at most a few megabytes."""
    return estimated_bytes(df) <= max_rows_per_task(df.sparkSession) * _STORED_ROW_BYTES


def is_much_smaller(df: DataFrame, other_df: DataFrame) -> bool:
    """Return whether ``other_df`` is large, and exceeds ``df`` enough to justify prefiltering."""
    return not is_small(other_df) and estimated_bytes(
        df
    ) * _PREFILTER_SIZE_RATIO <= estimated_bytes(other_df)


def target_bucket_bytes(spark: SparkSession) -> int:
    """Return the target bucket size for a stored table (32 MB by default)."""
    return _SLICES_PER_BUCKET * min_rows_per_slice(spark) * _STORED_ROW_BYTES


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a derived DataFrame that will be read several times, unless it is small."""
    return df if is_small(df) else materialize(df)
