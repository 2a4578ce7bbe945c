"""Fuzzy matching of current users with the same birthday and names within edit distance 1.

To avoid comparing all pairs of users with the same birthday, each distinct name is expanded into
patterns with a wildcard at one character or insertion point. Two distinct names share a pattern if
and only if they are one edit apart, so joining on the pattern generates only matching pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substr,
    to_json,
    unhex,
    when,
    xxhash64,
)

from dimhistory.functions.logic import filled
from dimhistory.functions.text import normalize_text
from dimhistory.operators.keyed import lookup_join
from dimhistory.users import TRACKED_COLUMNS, USERS
from dimhistory.versioning.merge import get_current_versions
from dimhistory.workspace import materialize

# Target number of users per salt bucket when joining users with an identical name and birthday.
USERS_PER_BLOCK = 256

_MATCH_COLUMNS = ("birthday", "first_name", "last_name")


def find_similar_pairs(dim_df: DataFrame) -> DataFrame:
    """Return each matching user pair once, with its edit ``distance`` and a ``same_email`` flag."""
    versions_df = dim_df.select(
        "id", "user_id", "birthday", *TRACKED_COLUMNS, "is_actual"
    )
    users_df = materialize(
        get_current_versions(versions_df, USERS)
        .filter(filled("birthday"))
        .select(
            "user_id",
            "birthday",
            *(normalize_text(name).alias(name) for name in TRACKED_COLUMNS),
        )
        .withColumn("name", unhex(sha2(to_json(struct(*_MATCH_COLUMNS)), 256)))
    )
    names_df = users_df.groupBy("name", *_MATCH_COLUMNS).agg(
        count("*").alias("bearers")
    )
    exact_matches_df = names_df.filter("bearers > 1").select(
        "name", col("name").alias("other"), "bearers"
    )
    matches_df = exact_matches_df.unionByName(_candidate_name_pairs(names_df))

    # Salt the join to limit skew: hash right-side users into buckets and replicate the left side to each.
    num_buckets = ceil(col("bearers") / USERS_PER_BLOCK)
    replicated_df = users_df.join(matches_df, "name").select(
        struct("user_id", *TRACKED_COLUMNS).alias("visitor"),
        (col("name") == col("other")).alias("namesake"),
        col("other").alias("name"),
        explode(sequence(lit(0), num_buckets - 1)).alias("block"),
    )
    salted_df = lookup_join(
        users_df, names_df.select("name", "bearers").filter(num_buckets > 1), ["name"]
    ).withColumn("block", coalesce(pmod(xxhash64("user_id"), num_buckets), lit(0)))
    return (
        replicated_df.repartition("name", "block")
        .join(salted_df, ["name", "block"])
        .filter(_is_valid_pair())
        .select(
            least("user_id", "visitor.user_id").alias("user_id_a"),
            greatest("user_id", "visitor.user_id").alias("user_id_b"),
            "birthday",
            (~col("namesake")).cast("bigint").alias("distance"),
            (col("email") == col("visitor.email")).alias("same_email"),
        )
    )


def _candidate_name_pairs(names_df: DataFrame) -> DataFrame:
    """Return (``name``, ``other``) pairs that share a pattern, with the user count for ``other``."""

    def build_variant(fuzzy_col: str, exact_col: str) -> Column:
        """Pair ``fuzzy_col`` with a blocking key shared by names that agree on the other match columns."""
        blocking_key = xxhash64(lit(fuzzy_col), "birthday", exact_col)
        return struct(col(fuzzy_col).alias("varied"), blocking_key.alias("family"))

    variant_structs = array(
        build_variant("first_name", "last_name"),
        build_variant("last_name", "first_name"),
    )
    variants_df = names_df.select("name", "bearers", inline(variant_structs))
    # Most names have a unique blocking key, so skip generating patterns for them.
    shared_keys_df = variants_df.groupBy("family").count().filter(col("count") > 1)
    offset, text = col("place"), col("varied")
    pattern = xxhash64(
        "family", left(text, offset), substr(text, offset + col("width") + 1)
    )
    patterns_df = (
        lookup_join(variants_df, shared_keys_df, ["family"], "left_semi")
        .withColumn("place", explode(sequence(lit(0), length(text))))
        .withColumn("width", explode(lit([0, 1])))
        .filter(offset + col("width") <= length(text))
        .select(pattern.alias("pattern"), "name", "bearers")
    )
    right_df = patterns_df.withColumnRenamed("name", "other")
    pairs_df = (
        patterns_df.drop("bearers")
        .join(right_df, "pattern")
        .filter(col("name") < col("other"))
    )
    return pairs_df.drop("pattern").distinct()


def _is_valid_pair() -> Column:
    """Build a predicate that drops mirrored exact matches and verifies hash matches by edit distance."""
    first_dist, last_dist = (
        levenshtein(name, f"visitor.{name}", threshold=1) for name in _MATCH_COLUMNS[1:]
    )
    is_ordered = col("visitor.user_id") < col("user_id")
    return when(col("namesake"), is_ordered).otherwise(first_dist + last_dist == 1)
