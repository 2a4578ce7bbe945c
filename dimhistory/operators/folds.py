"""Window functions that can be computed per ordered slice and then merged across slices."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from dimhistory.functions.logic import column


@dataclass(frozen=True)
class SortDirection:
    """The sort columns and direction used to order the rows of each key."""

    columns: tuple[str, ...]
    descending: bool = False

    def sort_keys(self) -> list[Column]:
        return [desc(name) if self.descending else asc(name) for name in self.columns]

    def first(self, value: Column, among: Column | bool = True) -> Column:
        """Return an aggregate that selects ``value`` from the first row matching ``among``."""
        return (max_by if self.descending else min_by)(value, self._place(among))

    def last(self, value: Column, among: Column | bool = True) -> Column:
        return (min_by if self.descending else max_by)(value, self._place(among))

    def _place(self, among: Column | bool) -> Column:
        return when(lit(among), struct(*self.columns))


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class WindowFunction(ABC):
    """Base class for window functions evaluated on ``value`` over the ordered rows of a key."""

    def __init__(self, value: Column | str):
        self.value = column(value)

    @abstractmethod
    def within(self, value: Column, window: WindowSpec) -> Column:
        """Compute the partial result within a single slice."""

    @abstractmethod
    def summary(self, order: SortDirection) -> Column:
        """Return the per-slice aggregate that other slices need to complete their results."""

    def across(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the summaries of the other slices."""
        return self.within(summary, slice_window)

    @abstractmethod
    def combine(self, partial: Column, carry: Column, window: WindowSpec) -> Column:
        """Merge the partial result with ``carry``, which is null if nothing carries over."""


class Lag(WindowFunction):
    """The value in the previous row."""

    def within(self, value, window):
        return lag(value).over(window)

    def summary(self, order):
        return order.last(self.value)

    def combine(self, partial, carry, window):
        has_neighbour = self.within(lit(True), window)
        return when(has_neighbour, partial).otherwise(carry)


class Lead(Lag):
    """The value in the next row."""

    def within(self, value, window):
        return lead(value).over(window)

    def summary(self, order):
        return order.first(self.value)


class LastBefore(WindowFunction):
    """The last non-null value in the preceding rows."""

    def within(self, value, window):
        return F.last(value, ignorenulls=True).over(_before(window))

    def summary(self, order):
        return order.last(self.value, among=self.value.isNotNull())

    def combine(self, partial, carry, window):
        return coalesce(partial, carry)


class FirstAfter(LastBefore):
    """The first non-null value in the following rows."""

    def within(self, value, window):
        # Use ``lead`` with ignoreNulls; ``first`` over the following rows would be quadratic.
        return call_function("lead", value, lit(1), lit(None), lit(True)).over(window)

    def summary(self, order):
        return order.first(self.value, among=self.value.isNotNull())


class MaxBefore(WindowFunction):
    """The maximum value in the preceding rows."""

    def within(self, value, window):
        return F.max(value).over(_before(window))

    def summary(self, order):
        return F.max(self.value)

    def combine(self, partial, carry, window):
        return greatest(partial, carry)


class RunningSum(WindowFunction):
    """The cumulative sum of a non-null value, including the current row."""

    def within(self, value, window):
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, order):
        return F.sum(self.value)

    def across(self, summary, slice_window):
        return F.sum(summary).over(_before(slice_window))

    def combine(self, partial, carry, window):
        return partial + coalesce(carry, lit(0))


class RowNumber(RunningSum):
    """The 1-based row number within each key."""

    def __init__(self):
        super().__init__(lit(1))
