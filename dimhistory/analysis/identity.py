"""Identity resolution for accounts that share an email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    stack,
    struct,
)

from dimhistory.functions.logic import filled
from dimhistory.functions.text import normalize_text, is_identifying_email
from dimhistory.operators.components import connected_components
from dimhistory.operators.folds import RunningSum
from dimhistory.operators.keyed import lookup_join
from dimhistory.operators.sizing import materialize_if_large
from dimhistory.operators.timeline import annotate
from dimhistory.users import TRACKED_COLUMNS, USERS
from dimhistory.versioning.history import VALIDITY_COLUMNS, chain_versions
from dimhistory.versioning.validity import merge_validity_intervals, has_duration


def _shared_emails(user_emails_df: DataFrame) -> DataFrame:
    """Return addresses ever used by multiple users, with the minimum user id as ``first_holder``."""
    return (
        user_emails_df.groupBy("address")
        .agg(
            F.min("user_id").alias("first_holder"),
            F.max("user_id").alias("last_holder"),
        )
        .filter(col("first_holder") != col("last_holder"))
        .drop("last_holder")
    )


def identity_clusters(records_df: DataFrame) -> DataFrame:
    """Cluster users into connected components linked by shared email addresses.

    ``cluster_id`` is the minimum user id in the cluster. Users of an address are linked to its minimum
    user id rather than pairwise, so a widely shared address adds only one edge per user.
    """
    user_emails_df = materialize_if_large(
        records_df.filter(filled("user_id"))
        .select("user_id", normalize_text("email").alias("address"))
        .distinct()
    )
    shared_emails_df = _shared_emails(
        user_emails_df.filter(is_identifying_email("address"))
    )
    edges_df = lookup_join(
        user_emails_df, shared_emails_df, ["address"], "inner"
    ).select("user_id", "first_holder")
    members_df = connected_components(edges_df).toDF("user_id", "cluster_id")
    sizes_df = members_df.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    roots_df = sizes_df.withColumn("user_id", col("cluster_id"))
    clustered_df = lookup_join(members_df, sizes_df, ["cluster_id"]).unionByName(
        roots_df
    )
    all_users_df = (
        user_emails_df.select("user_id")
        .distinct()
        .join(clustered_df, "user_id", "left")
    )
    return all_users_df.select(
        "user_id",
        coalesce("cluster_id", "user_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def person_history(valid_log_df: DataFrame, person_map_df: DataFrame) -> DataFrame:
    """Build one version history per person from the valid log rows of all their accounts.

    ``person_map_df`` maps each ``user_id`` to its ``person_id``.
    """
    records_df = valid_log_df.select(
        "id", "user_id", *TRACKED_COLUMNS, col("ts_db").alias("actual_from")
    )
    aliases_df = person_map_df.filter(col("user_id") != col("person_id"))
    person_id = coalesce("person_id", "user_id")
    events_df = lookup_join(records_df, aliases_df, USERS.key).withColumn(
        "person_id", person_id
    )
    versions_df = chain_versions(
        materialize_if_large(events_df), ["person_id"], TRACKED_COLUMNS, ["id"]
    )
    return versions_df.select(
        "person_id", "user_id", *TRACKED_COLUMNS, *VALIDITY_COLUMNS
    )


def find_concurrent_email_holders(dim_df: DataFrame) -> DataFrame:
    """Find addresses used by multiple users at once, with the peak user count and its start time."""
    user_emails_df = dim_df.filter(filled("user_id") & has_duration()).select(
        "id",
        "user_id",
        normalize_text("email").alias("address"),
        "actual_from",
        "actual_to",
    )
    shared_emails_df = _shared_emails(user_emails_df)
    candidates_df = materialize_if_large(
        lookup_join(user_emails_df, shared_emails_df, ["address"], "left_semi")
    )
    endpoints = stack(lit(2), "valid_from", lit(1), "valid_to", lit(-1)).alias(
        "at", "step"
    )
    deltas_df = materialize_if_large(
        merge_validity_intervals(candidates_df, ["address", "user_id"])
        .select("address", endpoints)
        .filter(filled("at"))
        .groupBy("address", "at")
        .agg(F.sum("step").alias("step"))
    )
    peaks_df = (
        annotate(deltas_df, ["address"], ["at"], holders=RunningSum("step"))
        .filter(col("holders") > 1)
        .groupBy("address")
        .agg(
            F.max("holders").alias("peak_holders"),
            min_by("at", struct(-col("holders"), "at")).alias("peak_from"),
        )
    )
    user_counts_df = candidates_df.groupBy("address").agg(
        count_distinct("user_id").alias("all_holders")
    )
    return peaks_df.join(user_counts_df, "address")
