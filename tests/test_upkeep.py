"""Test the side-table output and idempotency of the backfill and maintenance jobs."""

import json
from datetime import date

import pytest

from dimhistory import USERS, Dimension
from dimhistory.analysis.audits import audit_integrity
from dimhistory.jobs import backfill, maintenance
from dimhistory.plans import facts, identities, steps
from dimhistory.plans.common import (
    clone_dimension,
    clone_log,
    create_dimension,
    create_store,
    get_staging_store,
)
from dimhistory.plans.histories import EXTRACT_DEDUP_ORDER, EXTRACTED_AT
from dimhistory.sources import side_tables
from dimhistory.sources.keyed_table import KeyedTable
from dimhistory.sources.store import Store
from dimhistory.sources.tables import read_tables
from dimhistory.users import (
    ERASED_VALUES,
    ERASURES_SCHEMA,
    IMAGE_COLUMNS,
    INBOX_SCHEMA,
    LINES_SCHEMA,
)
from dimhistory.versioning.merge import plan_cycle
from dimhistory.versioning.staging import get_high_water_mark, stage_batch
from tests.awkward_tables import TIMESTAMPS, user
from tests.support import (
    to_multiset,
    make_dimension_df,
    image,
    make_log_df,
    summarize_versions,
    version,
)


@pytest.fixture
def dimension(spark, awkward_tables):
    return clone_dimension(spark, awkward_tables)


@pytest.fixture
def log(spark, awkward_tables):
    return clone_log(spark, awkward_tables)


JOBS = {
    "catch up": lambda dimension, log_df, _: backfill.catch_up(log_df, dimension),
    "merge a dump": lambda dimension, _, extract_df: backfill.merge_extract(
        extract_df, dimension, EXTRACTED_AT, EXTRACT_DEDUP_ORDER
    ),
    "overwrite": lambda dimension, log_df, _: maintenance.overwrite_carried(
        log_df, dimension, "birthday"
    ),
    "roll back": lambda dimension, *_: maintenance.roll_back(dimension, TIMESTAMPS[20]),
    "repair": lambda dimension, *_: maintenance.repair(dimension),
    "archive": lambda dimension, *_: maintenance.archive_versions(
        dimension, TIMESTAMPS[20]
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_is_idempotent(spark, awkward_tables, dimension, job):
    inputs = read_tables(spark, awkward_tables, "user_log", "user_extract")
    snapshots = [to_multiset(dimension.read())]
    for _ in range(2):
        JOBS[job](dimension, *inputs)
        snapshots.append(to_multiset(dimension.read()))
    assert snapshots[0] != snapshots[1] == snapshots[2]
    assert dimension.state().rows == snapshots[2].total()
    assert dimension.state().mark == get_high_water_mark(dimension.read(), USERS)


@pytest.mark.parametrize("job", ["catch up", "merge a dump"])
def test_load_creates_missing_dimension(spark, job):
    dimension = create_dimension(spark)
    log_df = make_log_df(spark, [image(1, "A", 1)])
    assert JOBS[job](dimension, log_df, log_df.select(*IMAGE_COLUMNS)) == 1
    assert dimension.read().dtypes == make_dimension_df(spark, []).dtypes


def test_restaging_overwrites_staging_table(spark, tmp_path):
    make_dimension_df(spark, []).write.parquet(f"{tmp_path}/user_dim.parquet")
    for name in "AB":
        log_df = make_log_df(spark, [image(1, name, 1)])
        log_df.write.parquet(f"{tmp_path}/user_log.parquet", "overwrite")
        steps.stage_batch(spark, str(tmp_path))
    store = get_staging_store(spark, str(tmp_path))
    assert [row.first_name for row in store.read(side_tables.STAGED).collect()] == ["B"]
    assert len(store.unlisted_folders()) == 1


def test_placeholders_and_person_mapping_are_persisted(spark, small_tables):
    def get_backing_store(df):
        return Store(spark, df.inputFiles()[0].rpartition("/data/")[0])

    inferred_df = facts.infer_missing_users(spark, small_tables)
    assert (
        to_multiset(get_backing_store(inferred_df).read(side_tables.PLACEHOLDERS))
        == to_multiset(inferred_df)
        != to_multiset([])
    )

    history_df = identities.golden_user_history(spark, small_tables)
    person_mapping = dict(get_backing_store(history_df).read("persons").collect())
    assert (
        set(person_mapping.values())
        == {row.person_id for row in history_df.collect()}
        < set(person_mapping)
    )


def test_rebuild_passes_audit_and_counts_invalid_rows(spark):
    rows = [
        image(1, "A", 1),
        image(1, "B", 2),
        image(None, "A", 1),
        image(2, "A", None),
    ]
    dimension = create_dimension(spark)
    assert backfill.rebuild(make_log_df(spark, rows), dimension) == 2
    assert audit_integrity(dimension.read()).isEmpty()


def test_late_row_backfill_persists_excluded_versions(spark, log, dimension):
    store = create_store(spark, "spliced")
    backfilled_df = backfill.splice_late_rows(
        log.read(), dimension.read(), USERS, store
    )
    retained_df = backfilled_df.select("version_id").dropna()
    excluded_df = store.read(backfill.EXCLUDED_VERSIONS)
    assert to_multiset(retained_df) + to_multiset(
        excluded_df.select("id")
    ) == to_multiset(dimension.read().select("id"))


def test_repeated_upsert_of_same_log_writes_nothing(spark, log):
    target = KeyedTable(create_store(spark, "current"), "current", USERS.key)
    target.store.create(target.name, log.read().select(*USERS.payload).schema)
    assert (
        backfill.upsert_latest(log.read(), target, USERS).count()
        == target.read().count()
        > 0
    )
    assert backfill.upsert_latest(log.read(), target, USERS).isEmpty()


def test_log_compaction_preserves_rows_and_next_staged_batch(log, dimension):
    before_df = log.read()
    high_water_mark = dimension.state().mark
    for _ in range(2):
        maintenance.compact_log(log, high_water_mark)
    archived_rows = to_multiset(log.store.read(side_tables.ARCHIVE))
    assert archived_rows and to_multiset(log.read()) + archived_rows == to_multiset(
        before_df
    )
    staged_df = stage_batch(log.read_above(high_water_mark), high_water_mark, USERS)
    assert to_multiset(staged_df) == to_multiset(
        stage_batch(before_df, high_water_mark, USERS)
    )


def test_repair_quarantines_each_removed_row_with_its_reason(spark):
    versions = [
        version(None, "A", 1),
        version(1, "A", None),
        version(1, "B", 1),
        version(1, "A", 1, 2),
        version(1, "A", 3, 4),
    ]
    dimension = create_dimension(spark)
    dimension.replace(make_dimension_df(spark, versions))
    maintenance.repair(dimension)
    reasons_df = dimension.store.read(side_tables.QUARANTINE).select("id", "reason")
    assert dict(reasons_df.collect()) == {
        1: "no_key",
        2: "no_start",
        3: "doubled",
        5: "no_change",
    }
    assert summarize_versions(dimension.read()) == [(1, "A", 1, None)]


def test_repaired_dimension_passes_audit(dimension):
    assert not audit_integrity(dimension.read()).isEmpty()
    maintenance.repair(dimension)
    assert audit_integrity(dimension.read()).isEmpty()


def test_retrying_interrupted_archive_does_not_lose_or_duplicate_rows(
    log, dimension, monkeypatch
):
    before_df = dimension.read()

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Dimension, "replace", raise_interrupt)
        maintenance.archive_versions(dimension, TIMESTAMPS[20])
    maintenance.archive_versions(dimension, TIMESTAMPS[20])

    archive_df = dimension.store.read(side_tables.ARCHIVE)
    assert to_multiset(dimension.read()) + to_multiset(
        archive_df.drop("archive_month")
    ) == to_multiset(before_df)
    assert any(
        f"/archive_month={date(2026, 3, 1)}/" in path
        for path in archive_df.inputFiles()
    )
    changes = [
        to_multiset(plan_cycle(log.read(), df, USERS).drop("id"))
        for df in (before_df, dimension.read())
    ]
    assert changes[0] == changes[1]
