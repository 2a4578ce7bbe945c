"""Historical poll schedules for replaying the loader against point-in-time views of a log."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dimhistory.functions.times import instant


class Poll(NamedTuple):
    """A scheduled load cycle that reads the rows that had arrived by ``polled_at``."""

    polled_at: datetime
    poll_id: int


def collect_poll_schedule(polls: DataFrame) -> list[Poll]:
    """Collect a table with one row per load cycle into a chronological list of polls."""
    return sorted(Poll(*row) for row in polls.select(*Poll._fields).collect())


def filter_arrived_by(
    log: DataFrame, as_of: datetime, arrival_col: str = "arrived_at"
) -> DataFrame:
    """Return the log rows that arrived at or before ``as_of``."""
    return log.filter(col(arrival_col) <= instant(as_of))
