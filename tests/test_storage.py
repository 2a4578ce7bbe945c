import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest

from dimhistory import USERS, workspace
from dimhistory.sources import csv_files
from dimhistory.sources.daily_log import DailyLog
from dimhistory.sources.keyed_table import KeyedTable
from dimhistory.sources.store import Store
from tests.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_df,
    image,
    make_log_df,
    timestamp_at_minute,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_transaction_commits_tables_atomically(spark, store):
    reader = Store(spark, store.folder.root)
    with store.transaction():
        store.append("one", spark.range(3))
        store.append("other", store.read("one"))
        assert not reader.has("one")
    assert (reader.version, reader.read("other").count()) == (1, 3)


def test_failed_transaction_is_not_visible_to_readers(spark, store):
    store.append("table", spark.range(3))
    with pytest.raises(KeyboardInterrupt), store.transaction():
        store.replace("table", spark.range(9))
        store.set_properties(done=True)
        raise KeyboardInterrupt
    assert (store.read("table").count(), store.properties) == (3, {})


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    before_df = store.replace("table", spark.range(3))
    (old_folder,) = map(store.location, store.segments("table"))
    after_df = store.replace("table", before_df.filter("id > 0"))
    assert (before_df.count(), after_df.count()) == (3, 2)
    assert store.unlisted_folders() == [old_folder]


def test_in_progress_write_is_not_purgeable(spark, store):
    with store.transaction():
        store.append("table", spark.range(3))
        assert Store(spark, store.folder.root).unlisted_folders() == []


def test_concurrent_writer_fails_on_commit_conflict(spark, store):
    with pytest.raises(FileExistsError), store.transaction():
        store.set_properties(writer="slow")
        Store(spark, store.folder.root).set_properties(writer="quick")
    assert store.properties == {"writer": "quick"}


def test_store_reads_latest_commit(spark, store):
    for commit_number in range(1, 24):
        store.set_properties(number=commit_number)
        assert Store(spark, store.folder.root).properties == {"number": commit_number}


def test_append_rejects_schema_mismatch(spark, store):
    store.append("table", spark.range(3))
    with pytest.raises(ValueError, match="bigint"):
        store.append("table", make_df(spark, [("3",)], "id string"))


def test_upserts_and_deletes_match_dict_semantics(either_spark, tmp_path):
    store = Store(either_spark, str(tmp_path))
    table, expected, rng = KeyedTable(store, "table", ["key"]), {}, random.Random(5)
    keys = [None, *range(3000)]
    for batch_id, size in enumerate([5, 3, len(keys), 3, 0, 3]):
        deleted_keys = [None, *rng.sample(keys, 3)]
        updates = dict.fromkeys(rng.sample(keys, size), batch_id)
        updates_df = make_df(either_spark, list(updates.items()), "key int, turn int")
        table.upsert(
            updates_df,
            removed=make_df(either_spark, [(key,) for key in deleted_keys], "key int"),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | updates
    assert to_multiset(table.read()) == to_multiset(list(expected.items()))


def test_upsert_rewrites_only_affected_buckets_and_leaves_old_ones_purgeable(
    sliced_spark, tmp_path
):
    store = Store(sliced_spark, str(tmp_path))
    table = KeyedTable(store, "table", ["id"])
    for size in (10_000, 1):
        table.upsert(sliced_spark.range(size))
    old_segments = store.segments("table")
    unlisted = store.unlisted_folders()
    table.upsert(sliced_spark.range(1))
    (replaced,) = (
        segment for segment in old_segments if segment not in store.segments("table")
    )
    assert len(old_segments) > 4 and table.read().count() == 10_000
    assert store.unlisted_folders() == [*unlisted, store.location(replaced)]


def test_daily_log_prunes_earlier_partitions(spark, tmp_path):
    log_df = make_log_df(
        spark, [image(1, "A", minute) for minute in (None, 0, 1440, 1500, 2880)]
    )
    daily_log = DailyLog(spark, str(tmp_path), USERS)
    daily_log.write(log_df)
    daily_log.write(log_df)
    assert to_multiset(daily_log.read().drop("day")) == to_multiset(log_df)
    for path in tmp_path.rglob("day=2025-06-01/*.parquet"):
        # Deliberately corrupt this partition so the read fails unless it is pruned.
        path.write_bytes(b"not parquet")
    assert sorted(
        row.id for row in daily_log.read_above(timestamp_at_minute(1440)).collect()
    ) == [4, 5]


def test_csv_export_round_trips_in_spark_and_duckdb(spark, tmp_path):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, 0, 1)
    rows = [
        (i, text, date(1, 1, 1), dst_gap_timestamp, None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    schema = "id bigint, name string, day date, stamp timestamp_ntz, flag boolean, last string"
    exported_df = csv_files.export_csv(make_df(spark, rows, schema), f"{tmp_path}/csv")
    assert to_multiset(exported_df) == to_multiset(rows)
    dialect = """header = true, quote = '"', escape = '"', allow_quoted_nulls = false"""
    duckdb_result = duckdb.sql(f"FROM read_csv('{tmp_path}/csv/*.csv', {dialect})")
    assert to_multiset(duckdb_result.fetchall()) == to_multiset(rows)


def test_csv_export_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    read_csv = csv_files.read_csv
    monkeypatch.setattr(
        csv_files, "read_csv", lambda *args: read_csv(*args).filter("id > 0")
    )
    with pytest.raises(OSError, match="wrote 3 rows"):
        csv_files.export_csv(spark.range(3), f"{tmp_path}/csv")


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        inner_path = Path(
            workspace.materialize(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
