"""Point-in-time lookups of dimension versions.

A version is valid over the half-open interval ``[actual_from, actual_to)``. A null end means
open-ended, and the current flag is ignored. Manual edits can leave overlapping versions. The
*effective* version is then the one with the latest start, with ties broken by the highest id.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from dimhistory.functions.logic import filled
from dimhistory.functions.times import (
    end_of_time,
    coalesce_open_end,
    epoch_micros,
    instant,
)
from dimhistory.operators.asof import as_of_join
from dimhistory.operators.intervals import label_islands
from dimhistory.operators.keyed import latest_per_key
from dimhistory.operators.neighbours import nearest_lower
from dimhistory.operators.sizing import materialize_if_large
from dimhistory.operators.timeline import Timeline

# Sort order of the versions within a key.
VERSION_ORDER = ("actual_from", "id")


def has_duration() -> Column:
    """Return a predicate for versions with a non-empty validity interval."""
    return col("actual_from") < coalesce_open_end("actual_to")


def is_valid_at(timestamp: Column) -> Column:
    """Return a predicate for versions that are valid at ``timestamp``."""
    return (col("actual_from") <= timestamp) & (
        timestamp < coalesce_open_end("actual_to")
    )


def get_versions_as_of(
    dimension: DataFrame, key: Sequence[str], timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the effective version of each non-null key at each timestamp, added as ``as_of``."""
    as_of = explode(array(*map(instant, timestamps))).alias("as_of")
    candidates = (
        dimension.filter(filled(*key))
        .select(as_of, "*")
        .filter(is_valid_at(col("as_of")))
    )
    return latest_per_key(candidates, ["as_of", *key], VERSION_ORDER)


def takeovers(
    dimension: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the transitions at which the effective version of a key changes.

    From ``since`` onward, the effective version is ``version``: a struct of ``columns``, or null if
    no version is valid. For rows with the same timestamp, the highest ``precedence`` applies. Every
    version takes effect at its start. When it ends, the latest earlier version that is still valid
    takes effect again, unless a later version has started by then.
    """
    versions = dimension.filter(filled(*key) & has_duration()).select(
        *key,
        *VERSION_ORDER,
        coalesce_open_end("actual_to").alias("_end"),
        struct(*columns).alias("version"),
    )
    with_neighbours = nearest_lower(
        Timeline(versions, key, VERSION_ORDER),
        versions,
        level=-epoch_micros("_end"),
        value=struct("actual_from", "version"),
        strictly=True,
    )

    def build_transition(
        since_col: str, precedence: Column, version_col: str
    ) -> Column:
        return struct(
            col(since_col).alias("since"),
            precedence.alias("precedence"),
            col(version_col).alias("version"),
        )

    opening = build_transition("actual_from", col("id"), "version")
    closing = build_transition("_end", lit(None), "lower_before.version")
    effective_at_end = col("_end") < coalesce_open_end("lower_after.actual_from")
    transitions = when(effective_at_end, array(opening, closing)).otherwise(
        array(opening)
    )
    return with_neighbours.select(*key, inline(transitions))


def join_versions_as_of(
    facts: DataFrame, transitions: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Add the ``version`` effective at each fact's ``time_col``, given the output of ``takeovers``.

    Also add ``key_seen``, which is true if the key had any transition by that time.
    """
    facts = materialize_if_large(facts)
    transitions = materialize_if_large(transitions)
    joined = as_of_join(
        facts, transitions, key, time_col, "since", "precedence", "_takeover"
    )
    key_seen = isnotnull("_takeover").alias("key_seen")
    return joined.select(*facts.columns, "_takeover.version", key_seen)


def merge_validity_intervals(
    dimension: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent or overlapping validity intervals within each group.

    If ``group_cols`` is the key plus some tracked columns, the result is the history that tracking
    only those columns would have produced. ``versions`` counts the rows in each merged interval.
    """
    end = coalesce_open_end("actual_to")
    versions = dimension.filter(has_duration()).select(
        *group_cols, *VERSION_ORDER, "actual_to"
    )
    return (
        label_islands(versions, group_cols, "actual_from", end, ["id"])
        .groupBy(*group_cols, col("island").alias("valid_from"))
        .agg(
            nullif(F.max(end), end_of_time()).alias("valid_to"),
            count("*").alias("versions"),
        )
    )
