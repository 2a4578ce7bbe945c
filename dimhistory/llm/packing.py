"""Training sequence packing with the minimum bin slack heuristic (Gupta and Ho, 1999).

Each document is first split into as many full sequences as possible, and its remainder is buffered
in a pool. Each further sequence starts with the longest buffered piece, and a subset-sum search
over the remaining lengths selects the pieces that come closest to filling it.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from dimhistory.llm.batches import map_batches, map_partitions, rows_of
from dimhistory.llm.documents import select_id_and_bytes
from dimhistory.llm.tokens import ID_TYPE, DocumentEncoder
from dimhistory.operators.sizing import shuffle_partitions

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

# Maximum number of pieces buffered per task.
POOL_PIECES = 4096

_PIECES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return Piece(
            self.doc_id, self.start + start, stop - start, self.doc_tokens, ids
        )


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 2048,
    max_slack: int = 8,
    shard_documents: int = 8192,
) -> DataFrame:
    """Pack every token of every document into sequences of at most ``capacity`` tokens.

    Returns one ``PIECES_SCHEMA`` row per piece. Documents are split only at multiples of the
    capacity, unless the best subset would leave more than ``max_slack`` positions unused, in which
    case one more piece is split to fill them. Only a shard's last sequence can have more padding.

    Documents are hash-partitioned into shards of about ``shard_documents``, each packed as a
    stream. The result is deterministic regardless of row order, partitioning or task retries.
    Every row is packed, including duplicates and rows with null ids. Null or empty text encodes to
    just the end token. Empty input returns no pieces.
    """
    num_shards = docs.count() // shard_documents + 1
    # Use the narrowest dtype that fits the vocabulary to reduce shuffle size.
    shuffle_dtype = np.min_scalar_type(encoder.largest_id).newbyteorder("<")

    def encode_batch(batch):
        token_ids = encoder.encode(batch["text"])
        return batch["doc_id"], [
            _cast_ids(ids, ID_TYPE, shuffle_dtype) for ids in token_ids
        ]

    encoded_df = map_batches(
        select_id_and_bytes(docs), encode_batch, "doc_id long, ids binary"
    )
    num_partitions = min(num_shards, shuffle_partitions(docs.sparkSession))
    sharded_df = (
        encoded_df.withColumn("turn", xxhash64("doc_id", "ids"))
        .withColumn("shard", pmod("turn", lit(num_shards)).cast("int"))
        .repartitionById(num_partitions, "shard")
        .sortWithinPartitions("shard", "turn", "doc_id")
        .select("shard", "doc_id", "ids")
    )

    def pack_shards(rows):
        for shard_id, shard_rows in groupby(rows, itemgetter(0)):
            documents = (
                _document_to_piece(doc_id, ids, shuffle_dtype)
                for _, doc_id, ids in shard_rows
            )
            for sequence_index, sequence in enumerate(
                fill_sequences(documents, capacity, max_slack)
            ):
                offset = 0
                for piece in sequence:
                    yield *piece[
                        :-1
                    ], sequence_index * num_shards + shard_id, offset, piece.ids
                    offset += piece.length

    def pack_partition(batches):
        packed_rows = pack_shards(chain.from_iterable(map(rows_of, batches)))
        while rows := list(islice(packed_rows, _PIECES_PER_BATCH)):
            yield zip(*rows)

    return map_partitions(sharded_df, pack_partition, PIECES_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its padded ``ids`` and its document spans in ``pieces``."""
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)")
    spans = collect_list(struct("offset", "length", "doc_id", "start"))
    return pieces_df.groupBy("sequence_id").agg(
        rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        sort_array(spans).alias("pieces"),
    )


def fill_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents of any length, yielding the pieces of each sequence."""
    pool = _PiecePool(capacity)
    for document in documents:
        remainder_start = document.length - document.length % capacity
        for start in range(0, remainder_start, capacity):
            yield [document.part(start, start + capacity)]
        if remainder_start < document.length:
            pool.add(document.part(remainder_start, document.length))
        while pool.size >= POOL_PIECES:
            yield pool.fill_sequence(max_slack)
    while pool.size:
        yield pool.fill_sequence(max_slack)


def solve_subset_sum(counts: Sequence[int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum up to ``capacity``, given ``counts[n]`` of length n.

    Reachable sums are tracked in an integer bitset. Long pieces are tried first and the search
    stops at an exact fit, which saves short pieces for filling gaps in later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in filter(counts.__getitem__, range(capacity, 0, -1)):
        history.append((length, reachable))
        for _ in range(min(counts[length], capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected_lengths = []
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected_lengths.append(length)
            total -= length
    return selected_lengths


class _PiecePool:
    """A buffer of pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self, capacity: int):
        self.size = 0
        self._capacity = capacity
        self._pieces = [[] for _ in range(capacity)]
        self._counts = [0] * capacity
        self._lengths = 0

    def add(self, piece: Piece) -> None:
        self._pieces[piece.length].append(piece)
        self._counts[piece.length] += 1
        self._lengths |= 1 << piece.length
        self.size += 1

    def fill_sequence(self, max_slack: int) -> list[Piece]:
        first_piece = self._take_longest()
        lengths = solve_subset_sum(self._counts, self._capacity - first_piece.length)
        sequence = [first_piece, *map(self._take, lengths)]
        slack = self._capacity - first_piece.length - sum(lengths)
        if slack > max_slack and self.size:
            piece_to_split = self._take_longest()
            sequence.append(piece_to_split.part(0, slack))
            self.add(piece_to_split.part(slack, piece_to_split.length))
        return sequence

    def _take_longest(self) -> Piece:
        return self._take(self._lengths.bit_length() - 1)

    def _take(self, length: int) -> Piece:
        self._counts[length] -= 1
        if not self._counts[length]:
            self._lengths ^= 1 << length
        self.size -= 1
        return self._pieces[length].pop()


def _document_to_piece(doc_id: int | None, ids: bytes, id_dtype: np.dtype) -> Piece:
    num_tokens = len(ids) // id_dtype.itemsize
    return Piece(doc_id, 0, num_tokens, num_tokens, _cast_ids(ids, id_dtype, ID_TYPE))


def _cast_ids(ids: bytes, source_dtype: np.dtype, target_dtype: np.dtype) -> bytes:
    return np.frombuffer(ids, source_dtype).astype(target_dtype).tobytes()
