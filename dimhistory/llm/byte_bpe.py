"""Byte-level BPE encoding and decoding using a token ranks file.

Long texts are split into overlapping chunks that are pre-tokenized in separate tasks. A chunk may
start in the middle of a pre-token, but once it reaches a boundary also found in the previous chunk,
the two tokenizations agree from that point on. The chunks are merged at those boundaries, and each
pre-token is then encoded independently.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length

from dimhistory.llm.batches import split_batches, concat_bytes, map_batches, rows_of
from dimhistory.llm.documents import row_key, text_or_empty

# Standard pre-tokenization: English contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits on each worker's cache of encoded pre-tokens: number of entries and pre-token length.
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_CHARS = 32

# Truncating a text can change this many trailing pre-tokens, e.g. 're becomes ' and r.
_UNSTABLE_PIECES = 2

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_CHUNK_SCHEMA = "doc_id long, text_hash long, start long, text string"


class ByteBpe:
    """A BPE tokenizer loaded from lines of a base64 token and its rank, which is also its id.

    ``pattern`` must match every character of a text and must not use capture groups or lookbehind.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        lines = map(bytes.split, Path(ranks_path).read_bytes().strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary())
        self._pattern = regex.compile(pattern)
        # Workers reuse broadcast values across tasks, so the pre-token cache persists too.
        self._ranks_and_memo = spark.sparkContext.broadcast((ranks, {}))
        self._tokens = spark.sparkContext.broadcast(tokens)

    def encode(
        self, docs: DataFrame, chunk_chars: int = 2**15, overlap: int = 256
    ) -> DataFrame:
        """Return each row's ``doc_id`` and token ``ids``. The result is independent of chunk size.

        Texts that fit in one chunk need no merging and are not shuffled. There are no special
        tokens. A null or empty text has no token ids. Duplicate rows and null ``doc_id`` values
        are preserved, and an empty input returns no rows.
        """
        if not 0 <= overlap < chunk_chars:
            raise ValueError("the overlap must be shorter than a chunk")
        pattern = self._pattern
        ranks_and_cache = self._ranks_and_memo

        def encode_short_texts(batch: pa.RecordBatch):
            pieces = map(pattern.findall, batch["text"].to_pylist())
            return batch["doc_id"], _encode_texts(pieces, *ranks_and_cache.value)

        def split_into_chunks(batch: pa.RecordBatch):
            chunks = [
                (doc_id, text_hash, start, text[start : start + chunk_chars + overlap])
                for doc_id, text_hash, text in rows_of(batch)
                for start in range(0, len(text) - overlap, chunk_chars)
            ]
            return zip(*chunks)

        def pretokenize(batch: pa.RecordBatch):
            lengths = [
                _piece_lengths(pattern, text) for text in batch["text"].to_pylist()
            ]
            return *batch.columns, lengths

        def merge_and_encode(chunks: pa.Table) -> pa.Table:
            starts, row_indices = np.unique(
                chunks["start"].to_numpy(), return_index=True
            )
            texts = chunks["text"].take(row_indices).to_pylist()
            lengths = [
                scalar.values.to_numpy()
                for scalar in chunks["lengths"].take(row_indices)
            ]
            text = "".join(chunk[:chunk_chars] for chunk in texts[:-1]) + texts[-1]
            bounds = merge_chunk_boundaries(
                pattern, text, map(_lengths_to_offsets, starts, lengths)
            ).tolist()
            pieces = [text[start:stop] for start, stop in pairwise(bounds)]
            ids = _encode_texts([pieces], *ranks_and_cache.value)
            num_copies = chunks.num_rows // len(starts)
            return pa.table({"doc_id": chunks["doc_id"][:1], "ids": ids}).take(
                [0] * num_copies
            )

        texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
        texts = texts.select("key.*", "text")
        is_long = length("text") > chunk_chars + overlap
        short_texts = texts.filter(~is_long).drop("text_hash")
        chunks = map_batches(texts.filter(is_long), split_into_chunks, _CHUNK_SCHEMA)
        repartitioned = chunks.repartition("doc_id", "text_hash", "start")
        return map_batches(short_texts, encode_short_texts, _ENCODED_SCHEMA).union(
            map_batches(
                repartitioned, pretokenize, f"{_CHUNK_SCHEMA}, lengths array<int>"
            )
            .groupBy("doc_id", "text_hash")
            .applyInArrow(merge_and_encode, _ENCODED_SCHEMA)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, which may not be valid UTF-8 for a partial text.

        A null array returns null. A null or out-of-vocabulary id fails the job.
        """
        broadcast_tokens = self._tokens

        @arrow_udf("binary")
        def concatenate(id_lists: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"ids": id_lists})])
            return pa.concat_arrays(
                [_decode(batch["ids"], broadcast_tokens.value) for batch in batches]
            )

        return concatenate(ids)


def merge_chunk_boundaries(
    pattern: regex.Pattern, text: str, chunk_bounds: Iterable[np.ndarray]
) -> np.ndarray:
    """Merge the pre-token boundaries of overlapping chunks into those of the full text.

    If two chunks share no boundary in their overlap, as in a very long word, the later chunk is
    pre-tokenized again from the last stable boundary.
    """
    current, *remaining = chunk_bounds
    merged = []
    for following in remaining:
        stable = current[: max(1, len(current) - _UNSTABLE_PIECES)]
        shared = np.intersect1d(
            stable[stable >= following[0]], following, assume_unique=True
        )
        sync_point = shared[0] if len(shared) else stable[-1]
        if not len(shared):
            following = _lengths_to_offsets(
                sync_point, _piece_lengths(pattern, text[sync_point : following[-1]])
            )
        merged.append(current[current < sync_point])
        current = following[following >= sync_point]
    return np.concatenate([*merged, current])


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Merge candidates are kept in a heap to avoid quadratic time on very long pre-tokens.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # Parts are indexed by start offset. A part merged into its left neighbour has a stop of None.
    stops = list(range(1, size + 1))
    previous = list(range(-1, size))
    candidates = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := ranks.get(piece[start : start + 2])) is not None
    ]
    heapify(candidates)
    while candidates:
        _, start, middle, stop = heappop(candidates)
        if stops[start] != middle or stops[middle] != stop:
            continue
        stops[start], stops[middle], previous[stop] = stop, None, start
        if start and (rank := ranks.get(piece[previous[start] : stop])) is not None:
            heappush(candidates, (rank, previous[start], start, stop))
        if stop < size and (rank := ranks.get(piece[start : stops[stop]])) is not None:
            heappush(candidates, (rank, start, stop, stops[stop]))
    return [ranks[piece[start:stop]] for start, stop in enumerate(stops) if stop]


def _piece_lengths(pattern: regex.Pattern, text: str) -> np.ndarray:
    return np.fromiter(map(len, pattern.findall(text)), np.int32)


def _lengths_to_offsets(start: int, lengths: np.ndarray) -> np.ndarray:
    return start + np.cumulative_sum(lengths, include_initial=True)


def _encode_texts(
    texts: Iterable[Sequence[str]], ranks: dict, cache: dict
) -> pa.ListArray:
    """Encode pre-tokenized texts as lists of token ids."""

    def encode_and_cache(piece: str) -> bytes:
        ids = np.array(merge_bytes(piece.encode(), ranks), np.int32).tobytes()
        if len(cache) < MAX_CACHED_PIECES and len(piece) <= MAX_CACHED_PIECE_CHARS:
            cache[piece] = ids
        return ids

    encoded = [
        b"".join([cache.get(piece) or encode_and_cache(piece) for piece in text])
        for text in texts
    ]
    ids = np.frombuffer(b"".join(encoded), np.int32)
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, encoded)]) // ids.itemsize, ids
    )


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    parts = tokens.take(id_lists.flatten())
    if parts.null_count:
        raise ValueError("an id is null or not in the vocabulary")
    sizes = id_lists.value_lengths().fill_null(0).to_numpy()
    return pc.if_else(
        id_lists.is_valid(), concat_bytes(parts, _lengths_to_offsets(0, sizes)), None
    )
