"""A change log partitioned by the date of its sequence column."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from dimhistory.functions.times import day_of, instant, is_in_dates
from dimhistory.sources.store import Store
from dimhistory.spec import DimensionSpec
from dimhistory.versioning.staging import filter_above_watermark

_TABLE = "log_by_day"

# A task reads up to 128 MB, so writing more daily partitions than this yields files under 1 MB.
DAYS_PER_TASK = 128


class DailyLog:
    """A log partitioned by day for pruning, as Spark can't use ``timestamp_ntz`` Parquet statistics."""

    def __init__(self, spark: SparkSession, root: str, spec: DimensionSpec):
        self.store = Store(spark, root)
        self.spec = spec

    def write(
        self, log: DataFrame, arrival_column: str | None = None, compact: bool = True
    ) -> None:
        """Overwrite the table with ``log``. Rows with a null timestamp go to the null partition.

        If ``arrival_column`` is given, each day's earliest arrival time is also recorded. With
        ``compact``, rows are rebalanced by day to reduce the file count. A working copy can disable
        it, in which case rows are shuffled only if the write would otherwise produce small files.
        """
        rows = log.withColumn("day", day_of(self.spec.sequence))
        with self.store.transaction():
            self.store.create(_TABLE, rows.schema)
            self.store.append(
                _TABLE,
                rows,
                "day",
                rebalance=compact or _needs_repartition_by_day(rows),
            )
            stored = self.read()
            first_arrivals = None
            if arrival_column:
                daily_arrivals = (
                    stored.dropna(subset=["day", arrival_column])
                    .groupBy("day")
                    .agg(F.min(arrival_column))
                )
                first_arrivals = {
                    day.isoformat(): ts.isoformat()
                    for day, ts in daily_arrivals.collect()
                }
            self.store.set_properties(first_arrivals=first_arrivals)

    def read(self) -> DataFrame:
        """Return all rows, including the ``day`` partition column."""
        return self.store.read(_TABLE)

    def read_above(
        self, watermark: datetime, as_of: datetime | None = None
    ) -> DataFrame:
        """Return the rows above ``watermark``, pruning the partitions of earlier days.

        If arrival times were recorded, partitions with no arrival by ``as_of`` are also pruned.
        """
        pruned = self.read().filter(col("day") >= day_of(instant(watermark)))
        if as_of and (arrivals := self.store.properties.get("first_arrivals")):
            visible_days = [
                day
                for day, ts in arrivals.items()
                if datetime.fromisoformat(ts) <= as_of
            ]
            pruned = pruned.filter(is_in_dates("day", visible_days))
        return filter_above_watermark(pruned, watermark, self.spec).drop("day")


def _needs_repartition_by_day(rows: DataFrame) -> bool:
    output_files = rows.select(spark_partition_id().alias("task"), "day").distinct()
    file_count, task_count = output_files.agg(
        count("*"), count_distinct("task")
    ).first()
    return file_count > DAYS_PER_TASK * task_count
