"""Tests that evaluate models on held-out rows and check for data leakage."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dimhistory.functions.times import instant
from dimhistory.learning import anomalies, duplicates, volatility, volume
from dimhistory.learning.classifier import compute_metrics
from dimhistory.plans import predictions
from dimhistory.plans.common import create_store
from dimhistory.plans.identities import read_all_user_images
from dimhistory.sources.tables import read_table
from dimhistory.users import ACTIONS_SCHEMA
from tests.awkward_tables import user
from tests.support import to_multiset, make_df, image, make_log_df, timestamp_at_minute

TEST_START = datetime(2026, 7, 6)
CUTOFF = datetime(2026, 6, 15)
HORIZON = timedelta(days=14)
FORECAST_START = datetime(2026, 6, 22)


def pairwise_auc(scored_df, label_col):
    pdf = scored_df.select("score", label_col).toPandas()
    positives, negatives = (
        pdf.score[pdf[label_col] == label].to_numpy() for label in (True, False)
    )
    return np.mean([np.mean(np.sign(score - negatives) + 1) / 2 for score in positives])


@pytest.fixture
def store(spark):
    return create_store(spark, "model")


def test_duplicate_scores_meet_auc_threshold_on_test_set(spark, large_tables, store):
    pairs_df = read_table(spark, large_tables, "match_labels")
    scored_df = duplicates.score_pairs(
        pairs_df, read_all_user_images(spark, large_tables), TEST_START, store
    )
    auc = pairwise_auc(
        scored_df.where("split = 'test'").join(pairs_df, "pair_id"), "same_person"
    )
    assert auc >= 0.9
    assert store.properties["quality"]["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )


def test_duplicate_scores_are_symmetric_and_ignore_held_out_labels(
    spark, awkward_tables, store
):
    scores = to_multiset(predictions.learn_duplicate_accounts(spark, awkward_tables))
    pairs_df = read_table(spark, awkward_tables, "match_labels")
    is_held_out = col("reviewed_at") >= instant(TEST_START)
    perturbed_df = pairs_df.repartition(3).withColumns(
        {
            "user_id_a": col("user_id_b"),
            "user_id_b": col("user_id_a"),
            "same_person": col("same_person") != is_held_out,
        }
    )
    images_df = read_all_user_images(spark, awkward_tables)
    assert (
        to_multiset(duplicates.score_pairs(perturbed_df, images_df, TEST_START, store))
        == scores
    )
    assert len(scores) == pairs_df.count()
    assert all(0 < score < 1 for _, _, score in scores)


def test_single_class_labels_score_every_pair_one_half(spark, awkward_tables, store):
    pairs_df = read_table(spark, awkward_tables, "match_labels").withColumn(
        "same_person", lit(True)
    )
    scored_df = duplicates.score_pairs(
        pairs_df, read_all_user_images(spark, awkward_tables), TEST_START, store
    )
    assert {row.score for row in scored_df.collect()} == {0.5}


def test_update_scores_meet_auc_threshold_without_leakage(spark, large_tables, store):
    scored_df = predictions.learn_next_update(spark, large_tables)
    assert pairwise_auc(scored_df, "updated") >= 0.65
    history_df = read_table(spark, large_tables, "user_log").where(
        col("arrived_at") < instant(CUTOFF)
    )
    history_scored_df = volatility.score_users(
        history_df.repartition(3), CUTOFF, HORIZON, store
    )
    assert to_multiset(history_scored_df.drop("updated")) == to_multiset(
        scored_df.drop("updated")
    )


def test_feature_and_label_windows_have_exact_boundaries(spark, store):
    arrivals = [
        (1, -1),
        (1, -2),
        (1, 0),
        (2, -1),
        (2, HORIZON.total_seconds()),
        (3, 0),
        (None, -1),
    ]
    rows = [
        image(user_number, "A", None, arrived_at=CUTOFF + timedelta(seconds=offset))
        for user_number, offset in arrivals
    ]
    scored_df = volatility.score_users(make_log_df(spark, rows), CUTOFF, HORIZON, store)
    assert to_multiset(scored_df) == to_multiset(
        [(user(1), 2, True, 0.5), (user(2), 1, False, 0.5)]
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, large_tables):
    log_df = read_table(spark, large_tables, "user_log")
    forecast = sorted(predictions.learn_log_volume(spark, large_tables).collect())
    previous_week_df = volume.forecast_arrivals(
        log_df, FORECAST_START - timedelta(weeks=1)
    )
    baseline = [row.actual_rows for row in sorted(previous_week_df.collect())]
    offsets = [row.hour_start - FORECAST_START for row in forecast]
    assert offsets == [timedelta(hours=hour) for hour in range(168)]
    error = sum(abs(row.forecast_rows - row.actual_rows) for row in forecast)
    assert error < sum(
        abs(predicted - row.actual_rows) for predicted, row in zip(baseline, forecast)
    )

    history_df = log_df.where(col("arrived_at") < instant(FORECAST_START))
    assert (
        sum(row.actual_rows for row in forecast) == log_df.count() - history_df.count()
    )
    history_only_forecast = sorted(
        volume.forecast_arrivals(history_df, FORECAST_START).collect()
    )
    assert [row.forecast_rows for row in history_only_forecast] == [
        row.forecast_rows for row in forecast
    ]


@pytest.mark.parametrize("hours_ago", [[], [1], [1, 1, 1, 2], [1000], [200_000, 3]])
def test_forecast_is_finite_with_sparse_history(spark, hours_ago):
    rows = [
        image(1, "A", 1, arrived_at=FORECAST_START - timedelta(hours=n))
        for n in hours_ago
    ]
    forecast = volume.forecast_arrivals(
        make_log_df(spark, rows), FORECAST_START
    ).collect()
    assert len(forecast) == 168
    assert all(0 <= row.forecast_rows < float("inf") for row in forecast)


def daily_seasonality(hour):
    return 60 + 40 * np.sin(hour / 24 * 2 * np.pi)


# Synthetic traffic as (weeks of history, arrival rate by week and hour of the week).
TRAFFIC_PATTERNS = {
    "weekly bulk load": (
        6,
        lambda week, hour: daily_seasonality(hour) + 4000 * (hour == 50),
    ),
    "fast growth": (3, lambda week, hour: 10 * 3**week + 0 * hour),
    "one jump": (6, lambda week, hour: daily_seasonality(hour) * (1 + 3 * (week >= 5))),
    "quiet weekends": (
        40,
        lambda week, hour: np.where(hour < 120, 2 * daily_seasonality(hour), 5),
    ),
}


@pytest.mark.parametrize("noisy", [False, True])
@pytest.mark.parametrize("traffic", TRAFFIC_PATTERNS)
def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, traffic, noisy):
    history_weeks, rate_fn = TRAFFIC_PATTERNS[traffic]
    rates = np.array(
        [rate_fn(week, np.arange(168)) for week in range(history_weeks + 1)]
    )
    counts = (
        np.random.default_rng(1).poisson(rates) if noisy else rates.round().astype(int)
    )
    hourly_counts = [
        (FORECAST_START + timedelta(hours=hour), int(count))
        for hour, count in enumerate(counts.flat, -168 * history_weeks)
    ]
    log_df = make_df(
        spark, hourly_counts, "arrived_at timestamp_ntz, size int"
    ).selectExpr("arrived_at", "explode(array_repeat(0, size))")
    _, actual, forecast = zip(
        *sorted(volume.forecast_arrivals(log_df, FORECAST_START).collect())
    )
    assert list(actual) == counts[-1].tolist()
    assert np.abs(forecast - counts[-1]).sum() <= np.abs(counts[-2] - counts[-1]).sum()
    assert traffic != "fast growth" or np.mean(forecast) > 2 * 90


def test_older_history_affects_forecast(spark):
    def run_forecast(hours_ago):
        rows = [(FORECAST_START - timedelta(hours=hours),) for hours in hours_ago]
        log_df = make_df(spark, rows, "arrived_at timestamp_ntz")
        return [
            row[2]
            for row in sorted(
                volume.forecast_arrivals(log_df, FORECAST_START).collect()
            )
        ]

    uniform_arrivals = np.random.default_rng(1).integers(1, 168 * 40, 30_000).tolist()
    assert (
        run_forecast(uniform_arrivals + [168 * 32] * 50_000)[0]
        > 2 * run_forecast(uniform_arrivals)[0]
    )


def test_anomaly_scores_agree_with_reviewer_labels(spark, large_tables):
    reviews_df = spark.read.parquet(f"{large_tables}/change_reviews.parquet").dropna(
        subset="verdict"
    )
    ranked_df = predictions.learn_suspicious_changes(spark, large_tables).join(
        reviews_df, "log_id"
    )
    labeled_df = ranked_df.select(col("score") / 100, col("verdict") != "benign").toDF(
        "score", "bad"
    )
    assert compute_metrics(labeled_df, "bad").area_under_roc > 0.7


def test_account_takeover_and_faulty_write_outrank_normal_changes(either_spark, store):
    # The accounts and the attack are synthetic.
    day, noon = 1440, 720
    rows = [image(i, "A", noon) for i in range(60)]
    rows += [
        image(i, "A", noon + 9 * day, email=f"{i}@example.com") for i in range(2, 60)
    ]
    takeover_row = image(0, "Z", 9 * day + 180, email="thief@example.org")
    faulty_row = image(
        1, "A", noon + 9 * day, created_at=None, arrived_at=timestamp_at_minute(9 * day)
    )
    nearby_actions = [
        (1, "password_reset", 175),
        (2, "payment", 185),
        (2, "payment", 185),
    ]
    action_rows = [
        (action_id, user(0), kind, 0, timestamp_at_minute(9 * day + minute))
        for action_id, kind, minute in nearby_actions
    ]
    log_df = make_log_df(either_spark, [*rows, takeover_row, faulty_row])
    actions_df = make_df(either_spark, action_rows, ACTIONS_SCHEMA)
    ranked = anomalies.rank_changes(log_df, actions_df, store).orderBy("rank").collect()

    assert [row.rank for row in ranked] == list(range(1, 61))
    assert [row.user_id for row in ranked[:2]] == [user(0), user(1)]
    assert (ranked[0].action_before, ranked[0].action_after) == (
        "password_reset",
        "payment",
    )
    assert (ranked[1].fields, ranked[1].delay) == ("created_at", "negative")
    assert ranked[1].score > 10 * ranked[2].score


def test_changes_are_ranked_by_descending_score(spark, small_tables):
    ranked = (
        predictions.learn_suspicious_changes(spark, small_tables)
        .orderBy("rank")
        .collect()
    )
    scores = [row.score for row in ranked]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))
    assert len({row.log_id for row in ranked}) == len(ranked) > 0


@pytest.mark.parametrize(
    "query",
    [
        predictions.learn_duplicate_accounts,
        predictions.learn_next_update,
        predictions.learn_suspicious_changes,
    ],
)
def test_empty_tables_return_no_scores(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
