"""Multi-column predicates and other small expression helpers."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, equal_null, isnotnull, transform


def column(col: Column | str) -> Column:
    """Convert a column or column name to a ``Column``."""
    return F.col(col) if isinstance(col, str) else col


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used in an array lambda."""
    return transform(array(value), body)[0]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def filled(*col_names: str) -> Column:
    """Return true where none of the columns is null."""
    return all_of(isnotnull(name) for name in col_names)


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return column(condition).eqNullSafe(True)


def differs_from(struct_col: str, col_names: Iterable[str]) -> Column:
    """Return true where any column differs from the field of the same name in ``struct_col``.

    Values are compared column by column with null-safe equality rather than through a hash.
    """
    return ~all_of(equal_null(name, f"{struct_col}.{name}") for name in col_names)
