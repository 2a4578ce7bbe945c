"""Read input tables with explicit schemas. Each table is one Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from dimhistory import users

SCHEMAS = {
    "user_log": users.LOG_SCHEMA,
    "user_dim": users.DIMENSION_SCHEMA,
    "user_inbox": users.INBOX_SCHEMA,
    "user_lines": users.LINES_SCHEMA,
    "user_edits": users.EDITS_SCHEMA,
    "user_extract": users.IMAGE_SCHEMA,
    "user_actions": users.ACTIONS_SCHEMA,
    "polls": users.POLLS_SCHEMA,
    "erasure_requests": users.ERASURES_SCHEMA,
    "match_labels": users.MATCH_LABELS_SCHEMA,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_discount double, l_tax double, l_shipdate timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``, skipping schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
