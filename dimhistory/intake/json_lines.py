"""Parse person records from raw JSON lines."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from dimhistory.functions.json_text import (
    may_contain_number_or_nested_value,
    stringify_json_values,
)
from dimhistory.functions.logic import any_of
from dimhistory.intake.records import has_bad_id, lacks_required_field

TEXT_FIELDS = ("id", "first_name", "last_name", "email")
TIMESTAMP_FIELDS = ("birthday", "created_at", "updated_at")

# Read fields as strings to distinguish an invalid timestamp from a malformed line.
RECORD_SCHEMA = ", ".join(
    f"{name} string" for name in (*TEXT_FIELDS, *TIMESTAMP_FIELDS)
)

# The only accepted timestamp format, e.g. 2025-09-28T05:36:10. Year 0 is rejected.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON in the ``body`` column, adding the record's fields and a ``status``.

    The status is the first of ``malformed``, ``missing_field``, ``bad_id`` and ``bad_time`` that
    applies, otherwise ``ok``. Non-string, non-null values are read as their raw JSON text.
    """
    parsed = _with_parsed_record(lines).select("*", "_record.*")
    timestamps = {name: _parse_timestamp(col(name)) for name in TIMESTAMP_FIELDS}
    status = (
        when(isnull("_record"), "malformed")
        .when(lacks_required_field(), "missing_field")
        .when(has_bad_id(), "bad_id")
        .when(
            any_of(isnotnull(name) & ts.isNull() for name, ts in timestamps.items()),
            "bad_time",
        )
        .otherwise("ok")
    )
    return parsed.withColumns({"status": status, **timestamps}).drop("_record")


def _with_parsed_record(lines: DataFrame) -> DataFrame:
    """Add ``_record``, which is null unless the body is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the body
    is parsed inside an array and must be followed directly by a random sentinel it cannot forge.
    """
    sentinel = f"g{uuid.uuid4().hex}"
    wrapped = concat(
        lit(f'{{"{sentinel}":['), "body", lit(f',{{"id":"{sentinel}"}}]}}')
    )
    schema = f"{sentinel} array<struct<{RECORD_SCHEMA}>>, broken string"
    items = col(f"_parsed.{sentinel}")
    is_well_formed = isnull("_parsed.broken") & (get(items, 1)["id"] == sentinel)
    body = col("body")
    raw_record = from_json(stringify_json_values(body), RECORD_SCHEMA)
    record = when(may_contain_number_or_nested_value(body), raw_record).otherwise(
        get(items, 0)
    )
    return (
        lines.withColumn(
            "_parsed", _evaluate_once(from_json(wrapped, schema, _STRICT_JSON))
        )
        .withColumn("_record", _evaluate_once(when(is_well_formed, record)))
        .drop("_parsed")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so filters on its fields do not recompute it."""
    return explode(array(expr))


def _parse_timestamp(text: Column) -> Column:
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
