import os
import signal
import threading

import pytest

from dimhistory import USERS, Dimension
from dimhistory.cli import main
from dimhistory.plans import loads_sql, reports_sql
from dimhistory.sources.csv_files import read_csv
from dimhistory.users import DIMENSION_SCHEMA, INBOX_SCHEMA
from tests.support import assert_matches_sql, image, make_log_df, summarize_versions


@pytest.fixture
def dimension(spark, tmp_path):
    return Dimension(spark, f"{tmp_path}/dimension", USERS)


@pytest.fixture
def run(spark, tmp_path, awkward_tables):
    """Return a CLI runner that expands {here} to tmp_path and {data} to the tables directory."""
    return lambda command: main(
        command.format(here=tmp_path, data=awkward_tables).split()
    )


STORE_ARGS = "--log {here}/log --dimension {here}/dimension"


def test_ingest_records_updates_adopted_tables(run, dimension, awkward_tables):
    run("adopt-log --source {data}/user_log.parquet --log {here}/log")
    run("adopt-dimension --source {data}/user_dim.parquet --dimension {here}/dimension")
    run(
        f"ingest-records --source {{data}}/user_inbox.parquet {STORE_ARGS} --clock 2026-06-30"
    )
    assert_matches_sql(dimension.read(), awkward_tables, loads_sql.INGEST_TO_DIMENSION)


def test_rebuild_with_missing_log_exits_without_writing_dimension(run, dimension):
    with pytest.raises(SystemExit, match="no log"):
        run(f"rebuild {STORE_ARGS}")
    assert not dimension.exists()


def test_load_files_follows_poll_schedule(run, dimension, awkward_tables):
    run(
        "load-files --source {data}/user_log.parquet --dimension {here}/dimension "
        "--polls {data}/polls.parquet"
    )
    assert_matches_sql(dimension.read(), awkward_tables, loads_sql.SCD2_POLL_LOOP)


def test_query_writes_results_to_target_directory(spark, run, awkward_tables, tmp_path):
    run("query --name reports.users_as_of --source {data} --target {here}/users")
    output_df = spark.read.parquet(f"{tmp_path}/users")
    assert_matches_sql(output_df, awkward_tables, reports_sql.USERS_AS_OF)


def test_load_stream_processes_landed_files_exactly_once(
    spark, run, dimension, tmp_path
):
    make_log_df(spark, [image(None, "A", 1)]).write.parquet(f"{tmp_path}/landing")
    for _ in range(2):
        run("load-stream --source {here}/landing --dimension {here}/dimension")
    assert summarize_versions(dimension.read()) == [(None, "A", 1, None)]
