"""Scores and forecasts from trained models, evaluated on held-out rows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dimhistory.learning import anomalies, duplicates, volatility, volume
from dimhistory.plans.common import create_store
from dimhistory.plans.identities import read_all_user_images
from dimhistory.sources.tables import read_table, read_tables


def learn_duplicate_accounts(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2026, 7, 6)
) -> DataFrame:
    """Predict the probability that each pair of accounts belongs to the same person."""
    pairs = read_table(spark, data_dir, "match_labels")
    images = read_all_user_images(spark, data_dir)
    return duplicates.score_pairs(
        pairs, images, test_from, create_store(spark, "model")
    )


def learn_next_update(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 6, 15),
    horizon: timedelta = timedelta(days=14),
) -> DataFrame:
    """Predict the probability that each user is updated within ``horizon`` after ``cutoff``."""
    log = read_table(spark, data_dir, "user_log")
    return volatility.score_users(log, cutoff, horizon, create_store(spark, "model"))


def learn_log_volume(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 6, 22)
) -> DataFrame:
    """Forecast hourly arrivals for the week starting at ``cutoff``, alongside the actual counts."""
    return volume.forecast_arrivals(read_table(spark, data_dir, "user_log"), cutoff)


def learn_suspicious_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all account changes by anomaly score to find account takeovers and faulty writers."""
    log, actions = read_tables(spark, data_dir, "user_log", "user_actions")
    return anomalies.rank_changes(log, actions, create_store(spark, "model"))
