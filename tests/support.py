"""Helpers for building small DataFrames and comparing results. All user data is synthetic."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimhistory.operators.sizing import SLICE_ROWS_SETTING, min_rows_per_slice
from dimhistory.sources.tables import SCHEMAS, table_path
from dimhistory.users import DIMENSION_SCHEMA, LOG_SCHEMA
from tests.awkward_tables import user

# Values that often fail to round-trip through text formats and databases.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "\\N",
        " padded ",
        "#",
        ",",
        '"',
        '""',
        'a"b',
        "a\\",
        '\\"',
        "\t",
    ),
    *("a\nb", "a\r\nb", "a\r", "é", "e\u0301", "😀", "\ufeff", "long " * 9000),
]


def make_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a session with the given settings, inheriting the slice size unless overridden."""
    session = spark.newSession()
    for name, value in (
        {SLICE_ROWS_SETTING: str(min_rows_per_slice(spark))} | settings
    ).items():
        session.conf.set(name, value)
    return session


def timestamp_at_minute(minute: int | None) -> datetime | None:
    return None if minute is None else datetime(2025, 6, 1) + timedelta(minutes=minute)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def image(
    user_number: int | None, name: str | None, minute: int | None, **overrides
) -> dict:
    """Build a user's change log row with the given first name and event/arrival minute."""
    return {
        "user_id": None if user_number is None else user(user_number),
        "first_name": name,
        "last_name": "Lee",
        "email": "someone@example.com",
        "created_at": timestamp_at_minute(0),
        "updated_at": timestamp_at_minute(0),
        "ts_db": timestamp_at_minute(minute),
        "arrived_at": timestamp_at_minute(minute or 0),
    } | overrides


def version(
    user_number: int | None, name: str, start: int, end: int | None = None, **overrides
) -> dict:
    validity = {
        "actual_from": timestamp_at_minute(start),
        "actual_to": timestamp_at_minute(end),
        "is_actual": end is None,
    }
    return image(user_number, name, start) | validity | overrides


def make_log_df(spark: SparkSession, rows: list[dict], first_id: int = 1) -> DataFrame:
    return make_df(
        spark,
        [{"id": row_id} | row for row_id, row in enumerate(rows, first_id)],
        LOG_SCHEMA,
    )


def make_dimension_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(
        spark,
        [{"id": row_id} | row for row_id, row in enumerate(rows, 1)],
        DIMENSION_SCHEMA,
    )


def summarize_versions(dimension_df: DataFrame) -> list[tuple]:
    """Return (user number, first name, start minute, end minute) per version, ordered by id."""

    def to_minutes(timestamp):
        return timestamp and (timestamp - timestamp_at_minute(0)) // timedelta(
            minutes=1
        )

    return [
        (
            row.user_id and int(row.user_id[-12:]),
            row.first_name,
            to_minutes(row.actual_from),
            to_minutes(row.actual_to),
        )
        for row in sorted(dimension_df.collect(), key=lambda row: row.id)
    ]


def to_multiset(rows: DataFrame | list) -> Counter:
    """Count rows for order-independent comparison, rounding floats to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.12g}")
        return value

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in collected_rows)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    actual = to_multiset(df)
    expected = to_multiset(rows)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert actual == expected, f"surplus rows {extra[:3]}, missing rows {missing[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Simulate corruption by temporarily zeroing the files, so reads fail within the block."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            if file.exists():
                file.write_bytes(content)
