"""Individual steps of an SCD2 load cycle, for previewing and debugging the next cycle."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from dimhistory.operators import keyed
from dimhistory.plans.common import (
    read_log_dimension_and_watermark,
    create_dimension,
    get_staging_store,
    stored,
)
from dimhistory.sources.database import embedded_database
from dimhistory.sources.database_tables import DatabaseDimension
from dimhistory.sources.side_tables import STAGED
from dimhistory.sources.tables import read_table, read_tables
from dimhistory.spec import MIN_WATERMARK
from dimhistory.users import DIMENSION_SCHEMA, IMAGE_COLUMNS, USERS
from dimhistory.versioning import merge, staging
from dimhistory.versioning.schedule import filter_arrived_by
from dimhistory.workspace import materialize


def _read_dimension_and_staged(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    log, dimension, watermark = read_log_dimension_and_watermark(spark, data_dir)
    return dimension, staging.stage_batch(log, watermark, USERS)


def scan_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change log with its declared schema and select the payload columns."""
    return read_table(spark, data_dir, "user_log").select(*IMAGE_COLUMNS, "ts_db")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark above which the next cycle reads the log."""
    return read_table(spark, data_dir, "user_dim").agg(
        staging.watermark_expr(USERS).alias("mark")
    )


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows above the watermark."""
    log, _, watermark = read_log_dimension_and_watermark(spark, data_dir)
    return staging.filter_above_watermark(log, watermark, USERS)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log row for each user, regardless of the watermark."""
    return keyed.latest_per_key(
        read_table(spark, data_dir, "user_log"), USERS.key, USERS.order
    )


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with the next cycle's batch and return it.

    The table is also registered as the temporary view ``staged_users``.
    """
    _, staged = _read_dimension_and_staged(spark, data_dir)
    table = get_staging_store(spark, data_dir).replace(STAGED, staged)
    table.createOrReplaceTempView("staged_users")
    return table


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged and dimension row counts, and the resulting load mode."""
    dimension, staged = _read_dimension_and_staged(spark, data_dir)
    counts = staged.agg(count("*").alias("staged_rows")).withColumn(
        "dimension_rows", dimension.agg(count("*")).scalar()
    )
    mode = when(col("staged_rows") == 0, "skip").when(
        col("dimension_rows") == 0, "full"
    )
    return counts.withColumn("mode", mode.otherwise("incremental"))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged user's change status, with flags for the columns that differ."""
    log, dimension, watermark = read_log_dimension_and_watermark(spark, data_dir)
    spec = replace(USERS, carried=("birthday",))
    compared = merge.detect_changes(
        dimension, staging.stage_batch(log, watermark, spec), spec
    )
    change_flags = [f"{name}_differs" for name in (*spec.tracked, *spec.carried)]
    return compared.select("user_id", "ts_db", "status", *change_flags)


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every staged row to an open (current) version."""
    _, staged = _read_dimension_and_staged(spark, data_dir)
    return merge.open_versions(staged, USERS)


def close_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the next cycle closes, in their closed state."""
    return merge.close_changed(*_read_dimension_and_staged(spark, data_dir), USERS)


def changed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successor versions that the next cycle inserts for changed keys."""
    return merge.changed_versions(*_read_dimension_and_staged(spark, data_dir), USERS)


def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial versions that the next cycle inserts for new keys."""
    return merge.new_keys(*_read_dimension_and_staged(spark, data_dir), USERS)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key that the next cycle assigns to each inserted version."""
    changes = merge.plan_cycle(
        *read_tables(spark, data_dir, "user_log", "user_dim"), USERS
    )
    return changes.filter(col("action") != merge.CLOSE).select(
        "id", "action", "user_id"
    )


def scd2_changeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the next cycle's closes and inserts without modifying the dimension."""
    log, dimension = read_tables(spark, data_dir, "user_log", "user_dim")
    return stored(spark, "change_set", lambda: merge.plan_cycle(log, dimension, USERS))


def scd2_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension that an initial full load would produce, without writing it."""
    log = read_table(spark, data_dir, "user_log")
    return merge.full_load(staging.stage_batch(log, MIN_WATERMARK, USERS), USERS)


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension with the staged batch merged in, without writing it."""
    return merge.merge(*_read_dimension_and_staged(spark, data_dir), USERS)


def scd2_run_batch(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 6, 1)
) -> DataFrame:
    """Return the dimension after two cycles: rows that arrived by ``cutoff``, then the rest."""
    log, dimension = read_tables(spark, data_dir, "user_log", "user_dim")
    for visible_log in (filter_arrived_by(log, cutoff), log):
        dimension = merge.run_batch(visible_log, dimension, USERS)
    return dimension


def write_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write the dimension in a single commit, then read it back."""
    dimension = create_dimension(spark)
    dimension.replace(read_table(spark, data_dir, "user_dim"))
    return dimension.read()


def jdbc_source_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension to an embedded database over JDBC, then read it back."""
    with embedded_database(spark) as database:
        table = DatabaseDimension(database, "user_dim", USERS, DIMENSION_SCHEMA)
        table.insert(read_table(spark, data_dir, "user_dim"))
        return materialize(table.read())
