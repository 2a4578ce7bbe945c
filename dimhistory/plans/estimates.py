"""Approximate queries based on sketches. They have error bounds instead of exact expected results."""

from pyspark.sql import DataFrame, SparkSession

from dimhistory.analysis import estimates
from dimhistory.operators.bloom import BloomFilter
from dimhistory.plans.common import read_log_dimension_and_watermark, create_store
from dimhistory.sources.key_filter import read_filter, write_filter
from dimhistory.sources.tables import read_table


def approx_changing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users a daily, weekly or single load would stage, using daily sketches."""
    sketches = estimates.daily_user_sketches(read_table(spark, data_dir, "user_log"))
    return estimates.estimate_distinct_users(
        create_store(spark, "sketches").replace("daily_users", sketches)
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the lag between ``ts_db`` and arrival.

    This shows how far behind the watermark rows arrive.
    """
    return estimates.arrival_lag(read_table(spark, data_dir, "user_log"))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the user ids and emails that exceed ``min_share`` of the log and will skew a load."""
    log = read_table(spark, data_dir, "user_log")
    return estimates.find_frequent_values(log, ["user_id", "email"], min_share)


def approx_known_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pending users as definitely new or possibly known using a stored Bloom filter."""
    log, dimension, watermark = read_log_dimension_and_watermark(spark, data_dir)
    store = create_store(spark, "known-users")
    write_filter(store, BloomFilter.build(dimension, ["user_id"]))
    return estimates.flag_pending_users(log, watermark, read_filter(store))
