"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, min_by, row_number, struct

from dimhistory.llm.batches import map_batches
from dimhistory.llm.documents import (
    row_key,
    text_bytes,
    tie_break,
    unwrap_row,
    wrap_row,
)
from dimhistory.llm.popcount_grid import find_spanning_edges
from dimhistory.llm.salting import salted_join
from dimhistory.operators.components import connected_components
from dimhistory.workspace import materialize

SHINGLE_SEED = 42

_SHINGLES_PER_STEP = 2**15


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component, including the document's own. See ``fingerprint`` for
    ``shingle_size``.

    Null and blank texts have fingerprint zero, which is matched like any other. Duplicate rows are
    preserved, and sharing an id does not link rows. Rows with null ids still belong to a component,
    whose id is null only if all its ids are null. Empty input returns no rows.
    """
    return _assign_components(docs, shingle_size, max_distance).select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` component: the one with the smallest id.

    Ties on id are broken by a hash of the text, then by a hash of the other columns.
    """
    canonical_keys_df = (
        _assign_components(docs, shingle_size, max_distance)
        .filter("key = first")
        .select("key")
        .distinct()
    )
    keyed_df = wrap_row(docs).withColumn("key", row_key("row.doc_id", "row.text"))
    row_num = row_number().over(Window.partitionBy("key").orderBy(tie_break()))
    ranked_df = keyed_df.join(canonical_keys_df, "key", "left_semi").withColumn(
        "place", row_num
    )
    return unwrap_row(ranked_df.filter("place = 1"))


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Return the SimHash as a long: the bits set in more than half of the XXH64 shingle hashes.

    A shingle is ``shingle_size`` consecutive words, or all words if there are fewer,
    ASCII-lowercased and joined by spaces. Repeated shingles count once per occurrence.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _assign_components(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its component's canonical key in ``first``."""

    def fingerprint_batch(batch: pa.RecordBatch):
        return batch["key"], [
            fingerprint(text, shingle_size) for text in batch["text"].to_pylist()
        ]

    fingerprints_df = materialize(
        map_batches(
            docs.select(row_key().alias("key"), text_bytes().alias("text")),
            fingerprint_batch,
            "key struct<doc_id: long, text_hash: long>, fingerprint long",
        )
    )
    # Deduplicate by fingerprint so that any number of copies becomes a single graph node.
    min_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    roots_df = connected_components(find_spanning_edges(nodes_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    root = coalesce("root", "fingerprint")
    components_df = materialize(
        nodes_df.join(roots_df, "fingerprint", "left").withColumn("root", root)
    )

    canonical_keys_df = components_df.groupBy("root").agg(min_key.alias("first"))
    labelled_nodes_df = salted_join(
        components_df, canonical_keys_df, ["root"], "fingerprint", "inner"
    )
    return salted_join(
        fingerprints_df,
        labelled_nodes_df.select("fingerprint", "first"),
        ["fingerprint"],
        "key",
        "inner",
    )
