import re

import pytest

from dimhistory import USERS, ConstraintError, Dimension, DimensionSpec
from dimhistory.analysis.audits import audit_integrity
from dimhistory.sources.tables import read_tables
from dimhistory.users import DIMENSION_SCHEMA
from dimhistory.versioning.merge import plan_merge, run_batch, get_merge_candidates
from dimhistory.versioning.staging import get_high_water_mark, stage_batch
from tests.support import (
    to_multiset,
    make_dimension_df,
    image,
    make_log_df,
    summarize_versions,
    version,
)


@pytest.fixture
def dimension(spark, tmp_path):
    return Dimension(spark, str(tmp_path), USERS)


def reopened(dimension):
    return Dimension(dimension.store.spark, dimension.store.folder.root, USERS)


def test_merge_rules_apply_to_manually_edited_versions(spark):
    existing_versions = [
        version(1, "only closed", 1, 2),
        version(2, "closed in advance", 1, 9),
        version(3, "same", 1),
        version(3, "other", 2),
        version(4, "no flag", 1, is_actual=None),
    ]
    log_df = make_log_df(
        spark, [image(user_number, "same", 9) for user_number in (1, 2, 3, 4)]
    )
    assert summarize_versions(
        run_batch(log_df, make_dimension_df(spark, existing_versions), USERS)
    ) == [
        (1, "only closed", 1, 2),
        (2, "closed in advance", 1, 9),
        (3, "same", 1, None),
        (3, "other", 2, 9),
        (4, "no flag", 1, None),
        (2, "same", 9, None),
        (3, "same", 9, None),
    ]


def test_merge_candidates_produce_same_changes_as_full_dimension(spark, awkward_tables):
    log_df, versions_df = read_tables(spark, awkward_tables, "user_log", "user_dim")
    watermark = get_high_water_mark(versions_df, USERS)
    staged_df = stage_batch(log_df, watermark, USERS)
    candidates_df = get_merge_candidates(versions_df, USERS, watermark)
    assert candidates_df.count() < versions_df.count()
    expected = to_multiset(plan_merge(versions_df, staged_df, USERS, last_id=0))
    assert (
        to_multiset(plan_merge(candidates_df, staged_df, USERS, last_id=0)) == expected
    )


def test_rejects_duplicate_version_ids(spark, dimension):
    with pytest.raises(ConstraintError, match="key_repeated"):
        dimension.replace(
            make_dimension_df(spark, [version(1, "A", 1), version(2, "A", 1, id=1)])
        )
    assert not dimension.exists()


@pytest.mark.parametrize(
    "roles",
    [
        {"key": ()},
        {"tracked": ()},
        {"carried": ("k",)},
        {"key": ("id",)},
        {"tracked": ("action",)},
        {"tracked": ("a.b",)},
        {"required": ("x",)},
    ],
)
def test_rejects_invalid_column_roles(roles):
    with pytest.raises(ValueError):
        DimensionSpec(**{"key": ("k",), "sequence": "at", "tracked": ("v",)} | roles)
