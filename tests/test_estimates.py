"""Tests that each estimate is within its error bound of the exact result."""

from bisect import bisect_left, bisect_right

import pytest

from dimhistory.operators.bloom import BloomFilter
from dimhistory.plans import estimates
from dimhistory.plans.common import create_store
from dimhistory.plans.common_sql import MIN_WATERMARK, mark
from dimhistory.sources import key_filter
from dimhistory.sources.tables import read_table
from tests.support import run_sql


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_user_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """
        SELECT ['week', 'day', 'all'][grouping(week, day)], coalesce(week, min(day)),
               count(*), count(DISTINCT user_id)
        FROM (
            SELECT *, arrived_at::DATE AS day, date_trunc('week', day)::DATE AS week FROM user_log
        )
        WHERE user_id IS NOT NULL GROUP BY GROUPING SETS (day, week, ()) HAVING count(*) > 0
        """,
    )
    estimated = sorted(estimates.approx_changing_users(spark, data_dir).collect())
    for row, (*period, user_count) in zip(estimated, sorted(exact), strict=True):
        assert list(row[:3]) == period
        assert row.users == pytest.approx(user_count, rel=0.05, abs=2)


def test_lag_quantiles_are_within_rank_error_bound(spark, data_dir):
    _, daily_lags = run_sql(
        data_dir,
        f"""
        SELECT arrived_at::DATE, list_sort(list(epoch_us(arrived_at) - epoch_us(ts_db)))
        FROM user_log WHERE ts_db > {MIN_WATERMARK} GROUP BY 1 ORDER BY 1
        """,
    )
    estimated = sorted(estimates.approx_arrival_lag(spark, data_dir).collect())
    for row, (day, lags) in zip(estimated, daily_lags, strict=True):
        assert row[:4] == (day, len(lags), lags[0], lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), row[4:]):
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= len(lags) / 1000 + 1
            )


def test_hot_keys_include_all_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    _, counts = run_sql(
        data_dir,
        """
        SELECT name, value, count(*)
        FROM (UNPIVOT (SELECT user_id, email FROM user_log) ON user_id, email) GROUP BY ALL
        """,
    )
    error_bound = read_table(spark, data_dir, "user_log").count() / 1000
    estimated = {
        row[:2]: row[2] for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    exact = {row[:2]: row[2] for row in counts}
    assert {value for value, count in exact.items() if count > 2 * error_bound} <= set(
        estimated
    )
    for value, estimate in estimated.items():
        assert exact[value] >= error_bound >= abs(estimate - exact[value])


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    _, pending = run_sql(
        data_dir,
        f"""
        SELECT user_id, count(*), EXISTS (FROM user_dim d WHERE d.user_id = l.user_id)
        FROM user_log l WHERE user_id IS NOT NULL AND ts_db > {mark()} GROUP BY 1 ORDER BY 1
        """,
    )
    estimated = sorted(estimates.approx_known_key_screen(spark, data_dir).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in pending]
    outcomes = [
        (is_known, row.maybe_known) for row, (*_, is_known) in zip(estimated, pending)
    ]
    assert (True, False) not in outcomes
    assert outcomes.count((False, True)) <= 0.02 * outcomes.count((False, False)) + 5


def test_stored_bloom_filter_uses_at_most_four_bytes_per_user(spark, data_dir):
    users_df = read_table(spark, data_dir, "user_dim").select("user_id")
    store = create_store(spark, "filter")
    key_filter.write_filter(store, BloomFilter.build(users_df, ["user_id"]))
    assert (
        store.size(key_filter.TABLE) <= 4 * users_df.dropna().distinct().count() + 4096
    )
