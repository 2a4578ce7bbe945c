"""Table maintenance: partitioning, compaction, rollback, repair, archival, erasure and export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dimhistory.analysis.log_quality import daily_partition_stats
from dimhistory.jobs import maintenance
from dimhistory.plans.common import clone_dimension, clone_log
from dimhistory.sources.csv_files import export_csv
from dimhistory.sources.daily_log import DailyLog
from dimhistory.sources.tables import read_table
from dimhistory.users import ERASED_VALUES, USERS
from dimhistory.versioning.staging import get_high_water_mark
from dimhistory.workspace import new_shared_path


def log_layout_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by day and return statistics for each partition."""
    daily_log = DailyLog(spark, new_shared_path(spark, "log-by-day"), USERS)
    daily_log.write(read_table(spark, data_dir, "user_log"))
    return daily_partition_stats(daily_log.read())


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the log to pending rows and each user's latest row up to the watermark."""
    watermark = get_high_water_mark(read_table(spark, data_dir, "user_dim"), USERS)
    return maintenance.compact_log(clone_log(spark, data_dir), watermark)


def dimension_rollback(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 5, 11)
) -> DataFrame:
    """Return a copy of the dimension with the loads after ``as_of`` rolled back."""
    return maintenance.roll_back(clone_dimension(spark, data_dir), as_of)


def dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the dimension so each user has contiguous versions and one current row."""
    return maintenance.repair(clone_dimension(spark, data_dir))


def dimension_archive(
    spark: SparkSession, data_dir: str, closed_before: datetime = datetime(2026, 5, 1)
) -> DataFrame:
    """Archive old versions of a dimension copy by month; return all versions with their ``store``."""
    dimension = clone_dimension(spark, data_dir)
    maintenance.archive_versions(dimension, closed_before)
    live = dimension.read().withColumn("store", lit("live"))
    archive = dimension.store.read(maintenance.ARCHIVE).withColumn(
        "store", lit("archive")
    )
    return live.unionByName(archive, allowMissingColumns=True)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests to copies of the log and dimension, and return their rows."""
    log = clone_log(spark, data_dir)
    dimension = clone_dimension(spark, data_dir)
    requests = read_table(spark, data_dir, "erasure_requests")
    maintenance.erase(requests, log, dimension, ERASED_VALUES)

    def select_with_table_name(name: str, df: DataFrame) -> DataFrame:
        table_name = lit(name).alias("table_name")
        return df.select(table_name, "id", "user_id", *ERASED_VALUES, "ts_db")

    return select_with_table_name("user_log", log.read()).union(
        select_with_table_name("user_dim", dimension.read())
    )


def dimension_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dimension to CSV, then read it back."""
    return export_csv(
        read_table(spark, data_dir, "user_dim"), new_shared_path(spark, "csv")
    )
