"""Shared settings and storage helpers for the predefined queries."""

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimhistory.jobs.ingest import user_log
from dimhistory.sources.change_log import ChangeLog
from dimhistory.sources.dimension import Dimension
from dimhistory.sources.store import Store
from dimhistory.sources.tables import read_tables, table_path
from dimhistory.spec import DimensionSpec
from dimhistory.users import DIMENSION_SCHEMA, USERS
from dimhistory.versioning.staging import get_high_water_mark
from dimhistory.workspace import new_shared_path, scratch_scope, get_shared_folder

# A fixed timestamp and seed make the results reproducible.
FIXED_NOW = datetime(2026, 6, 30)
SEED = 42


def create_store(spark: SparkSession, label: str) -> Store:
    return Store(spark, new_shared_path(spark, label))


def get_staging_store(spark: SparkSession, data_dir: str) -> Store:
    """Return the log staging store, of which there is one per application and ``data_dir``."""
    store_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{spark.sparkContext.applicationId} {data_dir}"
    )
    return Store(spark, f"{get_shared_folder(spark)}/staging-{store_id.hex}")


def stored(
    spark: SparkSession, table_name: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Commit the result of ``build_df`` to a new store and clean up its intermediate tables."""
    with scratch_scope(spark):
        return create_store(spark, table_name).replace(table_name, build_df())


def create_log(spark: SparkSession) -> ChangeLog:
    return user_log(spark, new_shared_path(spark, "log"))


def create_dimension(spark: SparkSession, spec: DimensionSpec = USERS) -> Dimension:
    return Dimension(spark, new_shared_path(spark, "dimension"), spec)


def clone_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    """Create a shallow clone of ``user_log`` that shares its files without modifying the source."""
    return create_log(spark).adopt(table_path(data_dir, "user_log"))


def clone_dimension(spark: SparkSession, data_dir: str) -> Dimension:
    """Create a shallow clone of ``user_dim``. See ``clone_log``."""
    return create_dimension(spark).adopt(
        table_path(data_dir, "user_dim"), DIMENSION_SCHEMA
    )


def read_log_dimension_and_watermark(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, datetime]:
    """Return ``user_log``, ``user_dim`` and the dimension's watermark."""
    log_df, dimension_df = read_tables(spark, data_dir, "user_log", "user_dim")
    return log_df, dimension_df, get_high_water_mark(dimension_df, USERS)
