"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows.

Each window of consecutive words gets two independent 64-bit rolling hashes. One selects its bucket
and the other identifies it within the bucket. The bucket count grows with the corpus while bucket
size stays constant, so the collision probability per window stays below 1e-12 at any scale.

Windows are shuffled as packed arrays, one row per batch and bucket. Duplicates within a batch are
resolved before the shuffle, so even a passage shared by a third of the corpus is sent to its bucket
only once per batch.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_list, expr, length

from dimhistory.llm.batches import unflatten_bytes, flatten_bytes, map_batches
from dimhistory.llm.documents import (
    WHITE_SPACE,
    select_id_and_bytes,
    text_bytes,
    unwrap_row,
    wrap_row,
)
from dimhistory.llm.id_lists import pack_ids, unpack_ids

BUCKET_BYTES = 8 * 2**20

# Odd multipliers for the two rolling hashes, which are computed modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_HASH_BASE_INVERSES = tuple(pow(base, -1, 2**64) for base in _HASH_BASES)

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_SPAN_TYPE = pa.struct([("first", pa.int64()), ("stop", pa.int64())])
_REMOVAL_TYPE = pa.struct(
    [("n_words", pa.int64()), ("removed", pa.list_(_SPAN_TYPE)), ("text", pa.binary())]
)
_REMOVAL_SCHEMA = (
    "n_words long, removed array<struct<first: long, stop: long>>, text binary"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Returns all rows with the cleaned ``text``, and adds ``n_words`` (before removal), ``n_removed``
    and ``removed``, the merged word index ranges from ``first`` to ``stop`` (exclusive). Duplicates
    are detected on the original input. Words must match exactly, and whitespace outside the removed
    ranges is preserved. Each bucket holds the windows of about ``bucket_bytes`` of text.

    Null texts and texts shorter than the window are unchanged. Duplicates within a document, or
    between rows with the same id, are kept. Rows with a null id cannot be ordered, so they are
    also unchanged. Empty input returns no rows.
    """
    output_columns = {
        name: col(name) for name in ("text", "n_words", "n_removed", "removed")
    }
    return unwrap_row(
        _deduplicate_passages(docs, window, bucket_bytes), **output_columns
    )


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop fully duplicated rows."""
    cleaned_df = _deduplicate_passages(docs, window, BUCKET_BYTES)
    return unwrap_row(
        cleaned_df.filter("n_removed = 0 OR n_removed < n_words"), text=col("text")
    )


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """Return both rolling hashes of each word window as an array of shape (2, num_windows)."""
    if len(words) < window:
        return np.empty((len(_HASH_BASES), 0), np.int64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    terms = word_hashes * _powers(_HASH_BASES, len(words))
    prefix_sums = np.cumulative_sum(terms, axis=1, include_initial=True)
    window_sums = prefix_sums[:, window:] - prefix_sums[:, :-window]
    return (window_sums * _powers(_HASH_BASE_INVERSES, window_sums.shape[1])).view(
        np.int64
    )


def _powers(bases: tuple[int, ...], count: int) -> np.ndarray:
    return np.array(bases, np.uint64)[:, None].repeat(count, axis=1).cumprod(axis=1)


def _deduplicate_passages(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_windows(texts: pa.Array, hash_lists: pa.Array) -> pa.Array:
        results = (
            _remove_marked_windows(text.as_py(), hashes.values, window)
            for text, hashes in zip(texts, hash_lists)
        )
        return pa.array(results, _REMOVAL_TYPE, size=len(texts))

    duplicates_df = _find_repeated_windows(
        select_id_and_bytes(docs).dropna(), window, bucket_bytes
    )
    joined_df = wrap_row(docs).join(
        duplicates_df, col("row.doc_id") == col("doc_id"), "left"
    )
    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and run it twice.
    result = remove_windows.asNondeterministic()(text_bytes("row.text"), "hashes")
    return joined_df.withColumn("cut", result).select(
        "row",
        coalesce(col("cut.text").cast("string"), "row.text").alias("text"),
        "cut.n_words",
        expr(
            "aggregate(cut.removed, 0L, (n, span) -> n + span.stop - span.first) AS n_removed"
        ),
        "cut.removed",
    )


def _find_repeated_windows(
    texts_df: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return each ``doc_id`` with the window ``hashes`` that also occur under a smaller id."""
    num_buckets = (
        texts_df.agg(F.sum(length("text"))).first()[0] or 0
    ) // bucket_bytes + 1

    def partition_windows(batch: pa.RecordBatch):
        hashes_per_doc = [
            window_hashes(text.split(), window) for text in batch["text"].to_pylist()
        ]
        doc_ids = (
            batch["doc_id"].to_numpy().repeat([h.shape[1] for h in hashes_per_doc])
        )
        hashes, bucket_hashes = np.concatenate(hashes_per_doc, axis=1)
        is_first, is_duplicate = _first_and_duplicate_masks(hashes, doc_ids)
        # Known duplicates only pass through, so bucket them by document id to avoid skew.
        bucket_hashes[is_duplicate] = doc_ids[is_duplicate] * np.uint64(
            _HASH_BASES[0]
        ).view(np.int64)
        group_keys = ((bucket_hashes >> 24) % num_buckets * 2 + is_duplicate).astype(
            np.min_scalar_type(2 * num_buckets)
        )
        indices = np.flatnonzero(is_first | is_duplicate)
        indices = indices[np.argsort(group_keys[indices], kind="stable")]
        bounds = _run_bounds(group_keys[indices])
        bucket_ids, duplicate_flags = np.divmod(
            group_keys[indices[bounds[:-1]]].astype(np.int64), 2
        )
        packed = unflatten_bytes(hashes[indices], 8 * bounds), pack_ids(
            doc_ids[indices], bounds
        )
        return bucket_ids, duplicate_flags == 1, *packed

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        hashes, offsets = flatten_bytes(bucket["hashes"].combine_chunks())
        hashes = hashes.view(np.int64)
        doc_ids = unpack_ids(bucket["doc_ids"].combine_chunks())
        is_duplicate = bucket["settled"].to_numpy().repeat(np.diff(offsets) // 8)
        is_duplicate |= _first_and_duplicate_masks(hashes, doc_ids)[1]
        return pa.table({"doc_id": doc_ids[is_duplicate], "hash": hashes[is_duplicate]})

    # Bucket assignment depends on batch contents, so sort to give task retries the same batches.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    return (
        map_batches(
            sorted_df,
            partition_windows,
            "bucket long, settled boolean, hashes binary, doc_ids binary",
        )
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, "doc_id long, hash long")
        .groupBy("doc_id")
        .agg(collect_list("hash").alias("hashes"))
    )


def _first_and_duplicate_masks(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one window per hash with the lowest doc id, and all with higher ids."""
    order = np.argsort(hashes)
    bounds = _run_bounds(hashes[order])
    ids = doc_ids[order]
    in_later_doc = ids > np.minimum.reduceat(ids, bounds[:-1]).repeat(np.diff(bounds))
    is_first, is_duplicate = np.zeros((2, len(hashes)), bool)
    is_first[np.maximum.reduceat(np.where(in_later_doc, -1, order), bounds[:-1])] = True
    is_duplicate[order[in_later_doc]] = True
    return is_first, is_duplicate


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _remove_marked_windows(
    text: bytes, duplicate_hashes: pa.Array | None, window: int
) -> tuple[int, list, bytes | None]:
    """Return the original word count, removed word ranges and cleaned text (None if unchanged)."""
    words = text.split()
    if duplicate_hashes is None:
        return len(words), [], None
    hashes = window_hashes(words, window)[0]
    sorted_duplicates = np.sort(duplicate_hashes.to_numpy())
    matches = np.flatnonzero(
        sorted_duplicates.take(sorted_duplicates.searchsorted(hashes), mode="clip")
        == hashes
    )
    if not len(matches):
        return len(words), [], None
    has_gap = np.diff(matches) > window
    starts = matches[np.r_[True, has_gap]]
    stops = matches[np.r_[has_gap, True]] + window

    in_word = np.r_[False, _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]]
    word_starts = np.r_[np.flatnonzero(in_word[1:] & ~in_word[:-1]), len(text)]
    retained_ranges = zip([0, *word_starts[stops]], [*word_starts[starts], len(text)])
    cleaned_text = b"".join(text[start:stop] for start, stop in retained_ranges)
    return len(words), list(zip(starts.tolist(), stops.tolist())), cleaned_text
