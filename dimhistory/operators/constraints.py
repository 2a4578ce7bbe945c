"""Not-null and primary key checks, which Parquet tables do not enforce themselves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
)


class ConstraintError(ValueError):
    """Raised when rows violate a constraint. ``violations`` maps each failed rule to its count."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(f"refusing to write rows that break constraints: {violations}")
        self.violations = violations


def null_counts(required_columns: Sequence[str]) -> dict[str, Column]:
    """Return aggregate expressions that count nulls in the required columns, keyed by rule."""
    return {f"{name}_null": count_if(isnull(name)) for name in required_columns}


def raise_on_violations(violations: dict[str, int]) -> None:
    """Raise ``ConstraintError`` if any rule has violations."""
    if failed_rules := {rule: count for rule, count in violations.items() if count}:
        raise ConstraintError(failed_rules)


def summarize_violations(
    df: DataFrame,
    required_columns: Sequence[str],
    primary_key: Column | None = None,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Return one row with ``rows``, ``violations`` by rule, and each ``greatest`` column's maximum.

    Not-null rules are named ``<column>_null``. A primary key adds ``key_null`` and
    ``key_repeated``, which counts duplicate rows beyond the first for each key.
    """
    rules = null_counts(required_columns)
    if primary_key is not None:
        rules["key_null"] = count_if(primary_key.isNull())
        rules["key_repeated"] = F.count(primary_key) - count_distinct(primary_key)
    map_args = [arg for rule, count in rules.items() for arg in (lit(rule), count)]
    return df.agg(
        F.count("*").alias("rows"),
        create_map(*map_args).cast("map<string, bigint>").alias("violations"),
        *(F.max(name).alias(name) for name in greatest),
    )


def enforce_constraints(
    df: DataFrame,
    required_columns: Sequence[str],
    primary_key: Column | None = None,
    greatest: Sequence[str] = (),
) -> Row:
    """Return the ``summarize_violations`` row, or raise ``ConstraintError`` if any rule fails."""
    summary = summarize_violations(df, required_columns, primary_key, greatest).first()
    raise_on_violations(summary["violations"])
    return summary


def check_constraints(
    df: DataFrame, required_columns: Sequence[str], primary_key: Column
) -> DataFrame:
    """Return one row per rule with its ``violations``, ``checked_rows`` and ``passed`` flag."""
    return (
        summarize_violations(df, required_columns, primary_key)
        .select(explode("violations").alias("rule", "violations"), "rows")
        .withColumnRenamed("rows", "checked_rows")
        .withColumn("passed", col("violations") == 0)
    )
