"""As-of join: match each event to the latest state for its key at or before the event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when, xxhash64

from dimhistory.functions.logic import filled
from dimhistory.operators.folds import LastBefore
from dimhistory.operators.timeline import annotate


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    join_keys: Sequence[str],
    at: str,
    since: str,
    tie_break: str,
    name: str,
) -> DataFrame:
    """Add the struct column ``name`` with the non-key columns of the state in effect at ``at``.

    Selects the key's latest state with ``since <= at``, breaking ties by the highest ``tie_break``.
    A null ``since`` means no lower bound. Events with a null key or timestamp get null. Both sides
    are unioned into one timeline instead of joined, so the work is linear and no event is dropped
    or duplicated.
    """
    state_columns = [column for column in states_df.columns if column not in join_keys]
    event_columns = [column for column in events_df.columns if column not in join_keys]
    state_rows_df = states_df.filter(filled(*join_keys)).select(
        *join_keys,
        col(since).alias("_at"),
        lit(False).alias("_is_event"),
        col(tie_break).alias("_tie"),
        struct(*state_columns).alias("_state"),
    )
    event_rows_df = events_df.select(
        *join_keys,
        col(at).alias("_at"),
        lit(True).alias("_is_event"),
        # Salt the sort key so many events with the same timestamp can be split across partitions.
        xxhash64(*event_columns).alias("_spread"),
        *event_columns,
    )
    timeline_df = annotate(
        state_rows_df.unionByName(event_rows_df, allowMissingColumns=True),
        join_keys,
        ["_at", "_is_event", "_tie", "_spread"],
        _in_force=LastBefore("_state"),
    )
    effective_state = when(isnotnull(at), col("_in_force"))
    return timeline_df.filter("_is_event").select(
        *events_df.columns, effective_state.alias(name)
    )
