"""Salted joins of per-key results back to rows with arbitrarily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from dimhistory.operators.sizing import shuffle_partitions


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, adding a ``salt`` column.

    Each key's rows are hashed on ``salt_by`` into as many salt buckets as there are shuffle
    partitions. Lookup rows are replicated only to non-empty buckets, so rare keys add no overhead.
    ``df`` is scanned twice.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", pmod(xxhash64(salt_by), lit(num_salts)))
    salted_keys = [*join_keys, "salt"]
    salted_lookup_df = (
        salted_df.select(*salted_keys).distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, salted_keys, how)
