"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from dimhistory.plans import audits, facts, histories, identities, reports, steps
from dimhistory.plans.common import read_log_dimension_and_watermark
from dimhistory.sources.tables import read_table
from dimhistory.users import USERS
from dimhistory.versioning import history, merge
from dimhistory.versioning.staging import stage_batch, filter_valid_rows
from dimhistory.workspace import materialize
from tests.support import get_executed_plan, make_session


@pytest.mark.parametrize(
    "query",
    [
        audits.load_backlog_status,
        audits.late_rows_report,
        facts.actions_by_domain_then_and_now,
        facts.temporal_join_histories,
        histories.bitemporal_history,
        identities.email_concurrent_holders,
        identities.similar_user_pairs,
        reports.most_changed_users,
        steps.detect_changes,
    ],
)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(spark, small_tables, query):
    plan = get_executed_plan(query(spark, small_tables))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_staging_pushes_down_watermark_filter_and_prunes_columns(spark, small_tables):
    session = make_session(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(steps.open_versions(session, small_tables))
    assert "GreaterThan(ts_db," in plan
    assert "arrived_at" not in plan


def test_build_log_versions_uses_single_shuffle_and_sort(either_spark, awkward_tables):
    valid_df = filter_valid_rows(
        read_table(either_spark, awkward_tables, "user_log"), USERS
    )
    plan = get_executed_plan(history.build_log_versions(valid_df, USERS))
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)


def test_merge_uses_single_join_for_updates_and_inserts(spark, small_tables):
    log_df, dimension_df, watermark = read_log_dimension_and_watermark(
        spark, small_tables
    )
    staged_df = materialize(stage_batch(log_df, watermark, USERS))
    plan = get_executed_plan(
        merge.plan_merge(dimension_df, staged_df, USERS, 0, staged_df.count())
    )
    assert plan.count("Join") == 1
