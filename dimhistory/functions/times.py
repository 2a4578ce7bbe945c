"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    expr,
    lit,
    pmod,
    split,
    trunc,
)

from dimhistory.functions.logic import column

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)


def instant(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would attach the local time zone."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return expr(f"INTERVAL '{count:d}' SECOND")


def _microsecond() -> Column:
    return expr("INTERVAL 1 MICROSECOND")


def microseconds(count: Column) -> Column:
    return _microsecond() * count


def just_before(moment: Column | str) -> Column:
    """Subtract one microsecond from a timestamp."""
    return column(moment) - _microsecond()


def end_of_time() -> Column:
    """Return a far-future sentinel timestamp for comparing open-ended intervals."""
    return expr("TIMESTAMP_NTZ '+100000-01-01 00:00:00'")


def coalesce_open_end(end: Column | str) -> Column:
    """Replace a null end timestamp with ``end_of_time``."""
    return coalesce(end, end_of_time())


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return call_function("div", column(end) - column(start), _microsecond())


def descending_time_key(moment: Column | str) -> Column:
    """Return an interval that decreases as the timestamp increases, for composite sort keys."""
    return instant(EPOCH) - column(moment)


def epoch_micros(moment: Column | str) -> Column:
    return micros_between(instant(EPOCH), moment)


def from_epoch_micros(micros: Column | str) -> Column:
    exact_seconds = column(micros).cast("decimal(20, 0)") / MICROS_PER_SECOND
    return instant(EPOCH) + exact_seconds.cast("interval second")


def time_bucket(
    moment: Column | str, bucket_seconds: int, origin: datetime = EPOCH
) -> Column:
    """Return the index of the bucket containing a timestamp. Bucket 0 starts at ``origin``."""
    micros = micros_between(instant(origin), moment)
    size = lit(bucket_seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, size), size)


def day_of(moment: Column | str) -> Column:
    return column(moment).cast("date")


def is_in_dates(date_col: Column | str, iso_dates: Iterable[str]) -> Column:
    """Check whether a date is in ``iso_dates``. A single literal keeps long lists fast to plan."""
    return array_contains(
        split(lit(" ".join(iso_dates)), " "), column(date_col).cast("string")
    )


def week_of(moment: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(day_of(moment), "week")
