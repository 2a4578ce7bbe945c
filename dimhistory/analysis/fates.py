"""Simulate the load outcome of each log row for a polling loader starting from an empty dimension.

This does not require building the dimension. A row's outcome is determined by the first poll that
reads it. The row is on time if it is above that poll's watermark, staged if it also sorts after the
user's earlier on-time rows, and loaded if it differs from the latest of those rows. Only computing
the watermarks requires one pass per poll.
"""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    from_json,
    get,
    isnull,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    struct,
    when,
)

from dimhistory.functions.logic import filled, is_true
from dimhistory.functions.times import instant, just_before, descending_time_key
from dimhistory.operators.folds import MaxBefore
from dimhistory.operators.search import search_sorted
from dimhistory.operators.timeline import annotate
from dimhistory.spec import MIN_WATERMARK
from dimhistory.users import TRACKED_COLUMNS, USERS
from dimhistory.versioning.schedule import Poll
from dimhistory.versioning.staging import filter_above_watermark
from dimhistory.workspace import materialize, scratch_scope


def classify_load_outcomes(log_df: DataFrame, schedule: Sequence[Poll]) -> DataFrame:
    """Return each log row's first poll and load outcome (``fate``). The schedule must be sorted."""
    timestamp = col("ts_db")
    watermark = get(
        _array_literal(replay_watermarks(log_df, schedule), "timestamp_ntz"), "turn"
    )
    poll_id = get(_array_literal([poll.poll_id for poll in schedule], "bigint"), "turn")
    is_on_time = is_true(timestamp > watermark)
    # Sort newest first within each poll so that only the latest row can exceed the running maximum.
    desc_sort_keys = {
        "falling_stamp": descending_time_key(timestamp),
        "falling_id": -col("id"),
    }
    ranked_df = annotate(
        _with_poll_index(log_df, schedule).withColumns(desc_sort_keys),
        USERS.key,
        ["turn", *desc_sort_keys],
        best=MaxBefore(when(is_on_time, _ranked_image())),
    )
    outcome = (
        when(poll_id.isNull(), "unseen")
        .when(~is_true(timestamp > instant(MIN_WATERMARK)), "unusable")
        .when(~is_on_time, "late")
        .when(_ranked_image() < col("best"), "superseded")
        .when(_opens_version(_ranked_image(), col("best")), "loaded")
        .otherwise("unchanged")
    )
    return ranked_df.select("id", poll_id.alias("poll_id"), outcome.alias("fate"))


def replay_watermarks(log_df: DataFrame, schedule: Sequence[Poll]) -> list[datetime]:
    """Return the watermark at the start of each poll. The schedule must be sorted."""
    watermarks = [MIN_WATERMARK]
    with scratch_scope(log_df.sparkSession):
        # Each user's map holds at most one candidate per poll, regardless of their row count.
        candidates_df = materialize(
            _with_poll_index(
                filter_above_watermark(log_df, MIN_WATERMARK, USERS), schedule
            )
            .groupBy("user_id", "turn")
            .agg(F.max(_ranked_image()).alias("claim"))
            .groupBy("user_id")
            .agg(
                map_from_entries(collect_list(struct("turn", "claim"))).alias("claims")
            )
        )
        while len(watermarks) < len(schedule):
            watermarks.append(
                _max_loaded_timestamp(candidates_df, watermarks) or watermarks[-1]
            )
    return watermarks[: len(schedule)]


def _max_loaded_timestamp(
    candidates_df: DataFrame, watermarks: list[datetime]
) -> datetime | None:
    """Return the maximum timestamp loaded by the poll that starts at the last watermark, or None."""
    current_index = len(watermarks) - 1
    watermark_array = _array_literal(watermarks, "timestamp_ntz")

    def was_on_time(poll_index: Column, candidate: Column) -> Column:
        return (poll_index < current_index) & (
            candidate["ts_db"] > get(watermark_array, poll_index)
        )

    previous_latest = array_max(map_values(map_filter("claims", was_on_time)))
    candidate = col("claim")
    is_staged = (candidate["ts_db"] > instant(watermarks[current_index])) & ~is_true(
        candidate < previous_latest
    )
    return (
        candidates_df.withColumn("claim", col("claims")[current_index])
        .filter(filled("claim"))
        .agg(
            F.max(
                when(
                    is_staged & _opens_version(candidate, previous_latest),
                    candidate["ts_db"],
                )
            )
        )
        .first()[0]
    )


def _ranked_image() -> Column:
    """Build a sortable struct of a row's ordering columns followed by its tracked values."""
    return struct(*USERS.order, struct(*TRACKED_COLUMNS).alias("image"))


def _opens_version(staged: Column, previous_latest: Column) -> Column:
    return isnull("user_id") | ~staged["image"].eqNullSafe(previous_latest["image"])


def _with_poll_index(df: DataFrame, schedule: Sequence[Poll]) -> DataFrame:
    """Add the poll index ``turn``: the number of polls that ran before the row arrived."""
    poll_times = _array_literal([poll.polled_at for poll in schedule], "timestamp_ntz")
    return search_sorted(
        df, "turn", poll_times, just_before("arrived_at"), len(schedule)
    )


def _array_literal(values: Sequence[int | datetime], element_type: str) -> Column:
    """Encode an array as a single literal in the query plan, regardless of its length."""
    string_array = from_json(lit(json.dumps(list(map(str, values)))), "array<string>")
    return string_array.cast(f"array<{element_type}>")
