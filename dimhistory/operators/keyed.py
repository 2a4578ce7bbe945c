"""Deduplication by key, and joins against tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, max_by, struct, xxhash64

from dimhistory.operators.bloom import BloomFilter
from dimhistory.operators.sizing import estimated_bytes, is_small, is_much_smaller


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by ``order_by``. Nulls sort lowest; null keys form one group.

    Partial aggregation runs before the shuffle, so each input task shuffles one row per key,
    regardless of how many rows the key has.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    output_cols = [
        name if name in key_cols else f"_latest.{name}" for name in df.columns
    ]
    return df.groupBy(*key_cols).agg(latest).select(*output_cols)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    Spark broadcasts ``lookup_df`` if it is small. Otherwise adaptive query execution splits the
    skewed partitions of ``df``, but only if the join does not share its shuffle with an adjacent
    aggregate or window. Adding the key's hash to the join keys forces a separate shuffle. Null
    keys never match.
    """
    key_hash = xxhash64(*key_cols)
    joined_df = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), ["_route", *key_cols], how
    )
    left_cols = df.columns
    return joined_df.select(
        *left_cols,
        *(name for name in joined_df.columns if name not in ("_route", *left_cols)),
    )


def selective_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or semi ``lookup_join`` that may match only a fraction of a large stored table.

    If there are too many keys to broadcast, the whole table would be shuffled only to drop most of
    it. A Bloom filter of the keys is far smaller, so it is broadcast to prefilter the table.
    """
    if not is_small(lookup_df) and is_much_smaller(lookup_df, df):
        df = prefilter_by_keys(df, lookup_df, key_cols)
    return lookup_join(df, lookup_df, key_cols, how)


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Drop most rows that cannot match ``lookup_df`` without shuffling them. All matches are kept.

    ``df`` is returned unchanged if filtering is not worth the cost (it is small, or under twice the
    size of ``lookup_df``), or if even a Bloom filter of the keys is too large to broadcast.
    """
    if is_small(df) or estimated_bytes(df) < 2 * estimated_bytes(lookup_df):
        return df
    if is_small(lookup_df):
        return lookup_join(
            df, broadcast(lookup_df.select(*key_cols)), key_cols, "left_semi"
        )
    bloom_filter = BloomFilter.build(lookup_df, key_cols)
    if not bloom_filter.can_be_broadcast:
        return df
    return bloom_filter.probe(df, "_wanted").filter("_wanted").drop("_wanted")


def exclude_keys(
    df: DataFrame, excluded_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Run a null-safe anti join against ``excluded_df`` and return the result in two parts.

    The first part is filtered without a shuffle, using a broadcast of the keys or of their Bloom
    filter. Only the second part goes through a join that may shuffle.
    """
    key_struct = struct(*key_cols)
    empty_df = df.limit(0)
    keys_df = excluded_df.select(key_struct.alias("_key"))
    condition = key_struct == col("_key")
    unmatched_df, candidates_df = empty_df, df
    if not is_small(df):
        if is_small(keys_df):
            return df.join(broadcast(keys_df), condition, "left_anti"), empty_df
        bloom_filter = BloomFilter.build(keys_df, ["_key"])
        if bloom_filter.can_be_broadcast:
            probed_df = bloom_filter.probe(
                df.withColumn("_key", key_struct), "_doubtful"
            )
            unmatched_df = probed_df.filter("NOT _doubtful").select(*df.columns)
            candidates_df = probed_df.filter("_doubtful").select(*df.columns)
    return unmatched_df, candidates_df.join(keys_df, condition, "left_anti")
