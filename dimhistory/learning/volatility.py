"""Predict which users will be updated soon from their update history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, date_diff, log1p, when

from dimhistory.functions.logic import filled
from dimhistory.functions.times import day_of, instant
from dimhistory.learning.classifier import LogisticModel, report_metrics
from dimhistory.sources.store import Store
from dimhistory.workspace import materialize

FEATURES = ("activity", "recent_activity", "silence", "age", "rewritten")


def build_user_features(
    log: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build per-user features from arrivals before ``cutoff`` and ``updated`` from later ones."""
    arrival = col("arrived_at")
    past_arrival = when(arrival < instant(cutoff), arrival)
    cutoff_date = day_of(instant(cutoff))
    return (
        log.filter(filled("user_id") & (arrival < instant(cutoff + horizon)))
        .groupBy("user_id")
        .agg(
            count(past_arrival).alias("past_rows"),
            bool_or(past_arrival.isNull()).alias("updated"),
            log1p(count(past_arrival)).alias("activity"),
            log1p(count_if(past_arrival >= instant(cutoff - horizon))).alias(
                "recent_activity"
            ),
            log1p(date_diff(cutoff_date, day_of(F.max(past_arrival)))).alias("silence"),
            log1p(date_diff(cutoff_date, day_of(F.min(past_arrival)))).alias("age"),
            (count(past_arrival) > 1).cast("int").alias("rewritten"),
        )
        .filter(col("past_rows") > 0)
    )


def score_users(
    log: DataFrame, cutoff: datetime, horizon: timedelta, store: Store
) -> DataFrame:
    """Predict each known user's probability of a new row within ``horizon`` after ``cutoff``.

    To avoid leakage, the model is trained on the same task shifted back by one horizon. Rows at or
    after the cutoff are used only for evaluation.
    """
    train_df = build_user_features(log, cutoff - horizon, horizon)
    LogisticModel.fit(train_df, FEATURES, "updated").save(store)
    score = LogisticModel.load(store).score().alias("score")
    features_df = build_user_features(log, cutoff, horizon)
    scored = materialize(features_df.select("user_id", "past_rows", "updated", score))
    report_metrics(scored, "updated", store)
    return scored
