"""Detect duplicate accounts with a classifier trained on manually labelled pairs.

An account is represented by the *match keys* of all its historical row images, and a pair's
features are the kinds of match key that both accounts share. Shared keys are found with an
equi-join, which avoids a cross join of the two accounts' images and makes the features symmetric.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    min_by,
    nullif,
    right,
    sort_array,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from dimhistory.functions.logic import all_of, filled, is_true
from dimhistory.functions.text import normalize_text, is_identifying_email
from dimhistory.functions.times import instant
from dimhistory.learning.classifier import LogisticModel, report_metrics
from dimhistory.operators.keyed import lookup_join, selective_lookup_join
from dimhistory.sources.store import Store
from dimhistory.users import TRACKED_COLUMNS
from dimhistory.workspace import materialize


def _match_key_hashes() -> dict[str, list[Column]]:
    """Return the match key hashes of a normalized row image by kind. Missing keys are null."""
    first, last, email = (nullif(col(name), lit("")) for name in TRACKED_COLUMNS)
    birthday = col("birthday")

    def hash_key(*parts: Column) -> Column:
        return when(all_of(part.isNotNull() for part in parts), xxhash64(*parts))

    def hash_prefix_and_suffix(name: Column) -> list[Column]:
        """Hash both ends of a name, since a typo or an accent leaves one of them unchanged."""
        half_length = floor(length(name) / 2).cast("int")
        return [
            hash_key(left(name, half_length + 1)),
            hash_key(right(name, half_length + 1)),
        ]

    return {
        "email": [when(is_identifying_email(email), xxhash64(email))],
        "first_name": [hash_key(first)],
        "last_name": [hash_key(last)],
        "birthday": [hash_key(birthday)],
        "birth_year": [hash_key(year(birthday))],
        "birth_month": [hash_key(trunc(birthday, "month"))],
        "full_name": [hash_key(least(first, last), greatest(first, last))],
        "first_name_half": hash_prefix_and_suffix(first),
        "last_name_half": hash_prefix_and_suffix(last),
    }


def account_match_keys(accounts: DataFrame, images: DataFrame) -> DataFrame:
    """Return each account's distinct match keys (``kind``, ``clue``) across all its row images."""
    key_structs = [
        struct(lit(kind).alias("kind"), key_hash.alias("clue"))
        for kind, key_hashes in _match_key_hashes().items()
        for key_hash in key_hashes
    ]
    return (
        selective_lookup_join(images, accounts, ["user_id"], "left_semi")
        .select(
            "user_id",
            "birthday",
            *(normalize_text(name).alias(name) for name in TRACKED_COLUMNS),
        )
        .select("user_id", inline(array(*key_structs)))
        .filter(filled("clue"))
        .distinct()
    )


def add_pair_features(pairs: DataFrame, images: DataFrame) -> DataFrame:
    """Add 0/1 ``shared_<kind>`` features to each pair of ``user_id_a`` and ``user_id_b``."""
    keyed_pairs = pairs.withColumn("pair", sort_array(array("user_id_a", "user_id_b")))
    members = keyed_pairs.select("pair", explode("pair").alias("user_id"))
    match_keys = materialize(
        account_match_keys(members.select("user_id").distinct(), images)
    )

    # Compute features once per distinct pair. Probe from the account with fewer match keys, so a
    # shared account's keys are not expanded for every pair it appears in.
    probe_accounts = (
        lookup_join(
            members, match_keys.groupBy("user_id").count(), ["user_id"], "inner"
        )
        .groupBy("pair")
        .agg(min_by("user_id", "count").alias("user_id"))
    )
    first_id = col("pair")[0]
    second_id = col("pair")[1]
    other_id = when(col("user_id") == first_id, second_id).otherwise(first_id)
    shared_kinds = (
        probe_accounts.join(match_keys, "user_id")
        .withColumn("user_id", other_id)
        .join(match_keys, match_keys.columns, "left_semi")
        .groupBy("pair")
        .agg(collect_set("kind").alias("kinds"))
    )
    features = [
        is_true(array_contains("kinds", kind)).cast("int").alias(f"shared_{kind}")
        for kind in _match_key_hashes()
    ]
    return lookup_join(keyed_pairs, shared_kinds, ["pair"]).select(
        *pairs.columns, *features
    )


def score_pairs(
    pairs: DataFrame, images: DataFrame, test_from: datetime, store: Store
) -> DataFrame:
    """Train on pairs labelled before ``test_from``, save the model and score every pair.

    Later labels are used only for evaluation.
    """
    split = (
        when(~filled("same_person", "reviewed_at"), "unlabelled")
        .when(col("reviewed_at") < instant(test_from), "train")
        .otherwise("test")
    )
    features_df = materialize(add_pair_features(pairs, images)).withColumn(
        "split", split
    )
    feature_cols = [name for name in features_df.columns if name.startswith("shared_")]
    train_df = features_df.filter(col("split") == "train")
    LogisticModel.fit(train_df, feature_cols, "same_person").save(store)
    scored = features_df.withColumn("score", LogisticModel.load(store).score())
    report_metrics(scored.filter(col("split") == "test"), "same_person", store)
    return scored.select("pair_id", "split", "score")
