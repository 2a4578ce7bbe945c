"""Rank account changes by anomaly score.

Each change is described by a few low-cardinality signals. The model holds the frequency of each
value, and a change's score is the sum of its values' surprisals (Goldstein and Dengel, 2012). The
method is unsupervised, and every score can be explained by its rarest signal. Account takeovers
show up in the changed fields and nearby actions; faulty writers show up in inconsistent timestamps
and changes to immutable fields.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    greatest,
    hour,
    isnull,
    levenshtein,
    lit,
    struct,
    when,
)

from dimhistory.functions.logic import all_of, any_of, differs_from, filled
from dimhistory.functions.text import email_domain, normalize_text, is_identifying_email
from dimhistory.functions.times import seconds
from dimhistory.operators.folds import FirstAfter, LastBefore
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.sizing import materialize_if_large
from dimhistory.operators.timeline import annotate
from dimhistory.sources.store import Store
from dimhistory.users import SENSITIVE_ACTIONS, TRACKED_COLUMNS, USERS
from dimhistory.versioning.staging import filter_valid_rows
from dimhistory.workspace import materialize

# An action within this many seconds of a change belongs to the same episode.
EPISODE_SECONDS = 3600

# The changed fields, the time since the previous row and the preceding action vary too much among
# normal users to be scored, so they are only shown to the reviewer.
SIGNALS = ("manner", "new_email", "stamps", "time_of_day", "action_after")

_IMMUTABLE_COLUMNS = ("birthday", "created_at")
_COMPARED_COLUMNS = (*TRACKED_COLUMNS, *_IMMUTABLE_COLUMNS)
_MAX_TYPO_EDITS = 2
_DURATION_BUCKETS = {
    "negative": 0,
    "seconds": 60,
    "minutes": 3600,
    "hours": 86_400,
    "days": 365 * 86_400,
}

Surprisals = dict[str, dict[str, float]]


def _duration_bucket(duration: Column) -> Column:
    buckets = (
        when(duration < seconds(limit), name)
        for name, limit in _DURATION_BUCKETS.items()
    )
    return coalesce(*buckets, lit("years"))


def _with_change_context(log: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the previous row (``before``) and adjacent sensitive actions to each valid log row."""
    sensitive_actions = actions.filter(col("kind").isin(*SENSITIVE_ACTIONS)).select(
        "user_id",
        col("occurred_at").alias("ts_db"),
        col("action_id").alias("id"),
        "kind",
    )
    events = filter_valid_rows(log, USERS).unionByName(
        materialize_if_large(sensitive_actions.dropna().distinct()),
        allowMissingColumns=True,
    )
    is_action = filled("kind")
    action = when(is_action, struct("kind", "ts_db"))
    return annotate(
        events,
        USERS.key,
        ["ts_db", "kind", "id"],
        before=LastBefore(when(~is_action, struct(*_COMPARED_COLUMNS, "ts_db"))),
        action_before=LastBefore(action),
        action_after=FirstAfter(action),
    ).filter(~is_action)


def extract_change_signals(log: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` for each log row that differs from the user's previous row."""
    change_ts = col("ts_db")
    changed_fields = (
        when(differs_from("before", [name]), name) for name in _COMPARED_COLUMNS
    )
    changed = {name: differs_from("before", [name]) for name in TRACKED_COLUMNS}
    cosmetic = (
        changed[name] & (normalize_text(name) == normalize_text(f"before.{name}"))
        for name in TRACKED_COLUMNS
    )
    change_type = (
        when(any_of(cosmetic), "cosmetic")
        .when(
            any_of(changed.values()) & differs_from("before", _IMMUTABLE_COLUMNS),
            "fixed_field_too",
        )
        .when(all_of(changed.values()), "new_identity")
        .otherwise("plain")
    )
    domain_distance = levenshtein(
        email_domain("email"), email_domain("before.email"), _MAX_TYPO_EDITS
    )
    email_status = (
        when(
            changed["email"] & ~is_identifying_email(normalize_text("email")),
            "unusable",
        )
        .when(domain_distance > 0, "lookalike_domain")
        .otherwise("plain")
    )
    timestamp_status = (
        when(col("arrived_at") < change_ts, "clock_ahead")
        .when(isnull("updated_at"), "incomplete")
        .otherwise("plain")
    )

    def nearby_action_kind(action_col: str) -> Column:
        in_episode = F.abs(change_ts - col(f"{action_col}.ts_db")) <= seconds(
            EPISODE_SECONDS
        )
        return (
            when(in_episode, col(f"{action_col}.kind"))
            .otherwise("none")
            .alias(action_col)
        )

    df = _with_change_context(log, actions)
    return df.filter(
        filled("before") & differs_from("before", _COMPARED_COLUMNS)
    ).select(
        col("id").alias("log_id"),
        "user_id",
        "ts_db",
        concat_ws(",", *changed_fields).alias("fields"),
        email_status.alias("new_email"),
        _duration_bucket(change_ts - col("before.ts_db")).alias("pause"),
        _duration_bucket(col("arrived_at") - change_ts).alias("delay"),
        change_type.alias("manner"),
        timestamp_status.alias("stamps"),
        when(hour("ts_db") < 6, "night").otherwise("day").alias("time_of_day"),
        nearby_action_kind("action_before"),
        nearby_action_kind("action_after"),
    )


def fit_surprisals(changes: DataFrame) -> Surprisals:
    """Compute the surprisal in bits of each signal value. Fewer than 100 values are collected."""
    signal_values = changes.unpivot([], list(SIGNALS), "signal", "value")
    counts = signal_values.groupBy("signal", "value").count()
    count_rows = sorted(counts.collect())
    total = sum(count for _, _, count in count_rows) / len(SIGNALS)
    model = {signal: {} for signal in SIGNALS}
    for signal, value, count in count_rows:
        model[signal][value] = math.log2(total / count)
    return model


def rank_changes(log: DataFrame, actions: DataFrame, store: Store) -> DataFrame:
    """Return each change with its ``score``, ``reason`` (rarest signal) and 1-based ``rank``."""
    changes = materialize(extract_change_signals(log, actions))
    model = fit_surprisals(changes)
    store.set_properties(model=model)

    def lookup_surprisal(signal: str) -> Column:
        cases = (
            when(col(signal) == value, bits) for value, bits in model[signal].items()
        )
        return coalesce(*cases, lit(0.0))

    surprisals = {signal: lookup_surprisal(signal) for signal in SIGNALS}
    reasons = [
        struct(
            surprisal.alias("bits"), concat_ws("=", lit(signal), signal).alias("text")
        )
        for signal, surprisal in surprisals.items()
    ]
    scored = changes.withColumns(
        {
            "score": F.round(sum(surprisals.values()), 6),
            "reason": greatest(*reasons)["text"],
        }
    )
    return add_row_numbers(scored, "rank", [desc("score"), "log_id"])
