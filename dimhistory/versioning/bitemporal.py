"""Bitemporal history that tracks the valid time and system time of each row image."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, equal_null, inline, struct, when

from dimhistory.functions.logic import is_true
from dimhistory.functions.times import epoch_micros, descending_time_key
from dimhistory.operators.folds import Lead, MaxBefore
from dimhistory.operators.keyed import lookup_join
from dimhistory.operators.neighbours import nearest_lower
from dimhistory.operators.sizing import materialize_if_large
from dimhistory.operators.timeline import Timeline, annotate
from dimhistory.spec import DimensionSpec
from dimhistory.versioning.staging import filter_valid_rows


def bitemporal_history(
    log: DataFrame, spec: DimensionSpec, arrival_col: str = "arrived_at"
) -> DataFrame:
    """Return one record per log row and system-time interval with a constant ``valid_to``.

    A row is valid from its timestamp until the next timestamp received so far for its key. Each
    arrival therefore opens two records: its own, and a revision of its predecessor with an earlier
    ``valid_to``. A record applies until the next record for the same log row supersedes it. If
    rows share a timestamp, the highest id received so far takes precedence.
    """
    images = filter_valid_rows(log, spec).select(
        col("id").alias("log_id"),
        *spec.key,
        *spec.tracked,
        col(spec.sequence).alias("valid_from"),
        col(arrival_col).alias("known_from"),
    )
    arrivals = _with_known_neighbours(images.drop(*spec.tracked), spec)

    def build_record(id_col: str, valid_to_col: str) -> Column:
        return struct(col(id_col).alias("log_id"), col(valid_to_col).alias("valid_to"))

    incoming = build_record("log_id", "successor.valid_from")
    revised = build_record("predecessor.log_id", "valid_from")
    # A predecessor with the same arrival time already emits this record itself.
    needs_revision = col("predecessor.known_from") < col("known_from")
    opened = when(needs_revision, array(incoming, revised)).otherwise(array(incoming))
    records = materialize_if_large(arrivals.select(inline(opened), "known_from"))
    intervals = annotate(
        records, ["log_id"], ["known_from"], known_to=Lead("known_from")
    )
    history = lookup_join(
        intervals, images.drop("known_from"), ["log_id"], "inner"
    ).select(
        "log_id",
        *spec.key,
        *spec.tracked,
        "valid_from",
        "valid_to",
        "known_from",
        "known_to",
    )
    # Drop zero-length validity intervals, which only mean that a higher id superseded the row.
    return history.filter(~equal_null("valid_from", "valid_to"))


def _with_known_neighbours(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add the ``predecessor`` and ``successor`` known at each row's arrival time.

    A row is dropped if one with the same timestamp and a higher id had arrived by then. The
    timeline is sorted in descending order so that the superseding row comes first.
    """
    timeline = Timeline(df, spec.key, ["valid_from", "log_id"], descending=True)
    priority = struct(
        descending_time_key("valid_from"), descending_time_key("known_from")
    )
    annotated = timeline.annotate(timeline.sliced(df), rival=MaxBefore(priority))
    with_neighbours = nearest_lower(
        timeline,
        annotated.filter(~is_true(col("rival") >= priority)).drop("rival"),
        level=epoch_micros("known_from"),
        value=struct("log_id", "valid_from", "known_from"),
    )
    renames = {"lower_before": "successor", "lower_after": "predecessor"}
    return with_neighbours.withColumnsRenamed(renames)
