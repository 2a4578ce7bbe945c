"""Store token ids as length-delimited records, with an offset index for shuffled reads.

Record layout (all numbers are little-endian)::

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of payload

    payload: uint8 has_id | int64 doc_id | uint8 bytes per token id (2 or 4) | token ids

Data files are stored in ``records/``. The Parquet table ``index/`` is written last and holds each
record's ``file``, ``offset``, ``size``, ``doc_id``, ``n_tokens`` and ``start`` (the total token
count of all preceding records). Each task attempt writes its own file and only indexed files are
read, so at worst a lost executor leaves an orphaned file.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from dimhistory.files import Folder
from dimhistory.llm.batches import BATCH_BYTES, map_partitions
from dimhistory.llm.documents import select_id_and_bytes
from dimhistory.llm.tokens import ID_TYPE, DocumentEncoder
from dimhistory.operators.sizing import shuffle_partitions
from dimhistory.workspace import materialize, scratch_scope

_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, size long, n_tokens long, start long"
)
_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<?qB"

# Conventional CRC masking constant in record formats, added to the rotated checksum.
_MASK_DELTA = 0xA282EAD8


def write_token_records(docs: DataFrame, encoder: DocumentEncoder, path: str) -> None:
    """Tokenize the documents and write them to a new folder in ascending ``doc_id`` order.

    Writes one record per row, including duplicates. Null ids sort first, and ties are broken by a
    hash of the text. A null or empty text is encoded as the end token alone. Empty input produces
    an empty index. Raises ``FileExistsError`` if the folder already has an index.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists("index"):
        raise FileExistsError(f"{folder.root}/index")
    uri = folder.address()
    bytes_per_id = 2 if encoder.largest_id < 2**16 else 4

    def write_shard(batches: Iterator[pa.RecordBatch]):
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        filename = f"{shard:06}-{uuid.uuid4().hex}.rec"
        filesystem, records_dir = _resolve_records_folder(uri)
        filesystem.create_dir(records_dir)
        byte_offsets, token_offsets = [0], [0]
        with filesystem.open_output_stream(f"{records_dir}/{filename}") as file:
            for batch in chain([first_batch], batches):
                encoded = encoder.encode(batch["text"])
                records = [
                    frame_record(_build_payload(doc_id, ids, bytes_per_id))
                    for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded)
                ]
                file.write(b"".join(records))
                sizes = list(map(len, records))
                token_counts = [len(ids) // ID_TYPE.itemsize for ids in encoded]
                byte_offsets = list(accumulate(sizes, initial=byte_offsets[-1]))
                token_offsets = list(
                    accumulate(token_counts, initial=token_offsets[-1])
                )
                filenames, shards = [filename] * len(sizes), [shard] * len(sizes)
                yield batch["doc_id"], filenames, byte_offsets[
                    :-1
                ], sizes, token_counts, token_offsets[:-1], shards

    sorted_df = select_id_and_bytes(docs).orderBy("doc_id", xxhash64("text"))
    with scratch_scope(spark):
        index_df = materialize(
            map_partitions(sorted_df, write_shard, f"{_INDEX_SCHEMA}, shard int")
        )
        _with_global_offsets(index_df).write.parquet(f"{folder.root}/index")


def read_token_records(
    spark: SparkSession, path: str, seed: int | None = None
) -> DataFrame:
    """Read each record's ``doc_id``, ``start`` and ``ids`` (32-bit integers packed as binary).

    Records are returned in write order, or in a reproducible random order if ``seed`` is given.
    Only the index is shuffled. A corrupt or missing record fails the read.
    """
    folder = Folder(spark, path)
    uri = folder.address()
    sort_key = col("start") if seed is None else xxhash64(lit(seed), "start")
    index_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder.root}/index")
        .repartitionByRange(shuffle_partitions(spark), sort_key)
        .sortWithinPartitions(sort_key)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]):
        filesystem, records_dir = _resolve_records_folder(uri)
        for batch in batches:
            chunk_ids = np.cumsum(batch["size"].to_numpy()) // BATCH_BYTES
            for locations in _split_into_runs(batch, np.diff(chunk_ids) != 0):
                doc_ids, token_ids = zip(
                    *map(
                        _parse_payload,
                        _read_payloads(filesystem, records_dir, locations),
                    )
                )
                yield doc_ids, locations["start"], token_ids

    locations_df = index_df.select("file", "offset", "size", "start")
    return map_partitions(
        locations_df, read_partition, "doc_id long, start long, ids binary"
    )


def frame_record(payload: bytes) -> bytes:
    """Frame a payload with a length prefix and checksums."""
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe_records(data: bytes) -> Iterator[bytes]:
    """Yield each record's payload. Raise ``ValueError`` if a record is corrupt or truncated."""
    offset = 0
    while offset < len(data):
        length, offset = _read_verified_bytes(data, offset, struct.calcsize(_LENGTH))
        payload, offset = _read_verified_bytes(
            data, offset, *struct.unpack(_LENGTH, length)
        )
        yield payload


def _masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, masked so it stays effective on data with embedded checksums."""
    checksum = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((checksum >> 15 | checksum << 17) + _MASK_DELTA) % 2**32
    )


def _read_verified_bytes(data: bytes, offset: int, size: int) -> tuple[bytes, int]:
    """Return ``size`` bytes and the next field's offset after verifying the trailing checksum."""
    field = data[offset : offset + size]
    next_offset = offset + size + struct.calcsize(_CHECKSUM)
    if data[offset + size : next_offset] != _masked_checksum(field):
        raise ValueError("damaged token record: a checksum does not match")
    return field, next_offset


def _build_payload(doc_id: int | None, token_ids: bytes, bytes_per_id: int) -> bytes:
    header = struct.pack(_HEADER, doc_id is not None, doc_id or 0, bytes_per_id)
    return (
        header + np.frombuffer(token_ids, ID_TYPE).astype(f"<u{bytes_per_id}").tobytes()
    )


def _parse_payload(payload: bytes) -> tuple[int | None, bytes]:
    has_id, doc_id, bytes_per_id = struct.unpack_from(_HEADER, payload)
    token_ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_HEADER)
    )
    return doc_id if has_id else None, token_ids.astype(ID_TYPE).tobytes()


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    """Convert ``start`` from a shard-local to a global offset, collecting one row per shard."""
    shard_totals = sorted(index_df.groupBy("shard").sum("n_tokens").collect())
    base_offsets = accumulate(
        (token_count for _, token_count in shard_totals), initial=0
    )
    offsets_df = index_df.sparkSession.createDataFrame(
        [(shard, base) for (shard, _), base in zip(shard_totals, base_offsets)],
        "shard int, base long",
    )
    joined_df = index_df.join(broadcast(offsets_df), "shard")
    return joined_df.withColumn("start", col("base") + col("start")).drop(
        "shard", "base"
    )


def _read_payloads(
    filesystem: fs.FileSystem, records_dir: str, locations: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the payloads at the given locations, reading contiguous records in one request."""
    files = locations["file"].to_numpy(zero_copy_only=False)
    offsets = locations["offset"].to_numpy()
    sizes = locations["size"].to_numpy()
    for run in _split_into_runs(
        locations, (files[1:] != files[:-1]) | (np.diff(offsets) != sizes[:-1])
    ):
        filename = run["file"][0].as_py()
        size = int(run["size"].to_numpy().sum())
        with filesystem.open_input_file(f"{records_dir}/{filename}") as file:
            data = file.read_at(size, run["offset"][0].as_py())
        if len(data) < size:
            raise ValueError(f"damaged token record: {filename} is cut off")
        yield from unframe_records(data)


def _split_into_runs(
    batch: pa.RecordBatch, is_run_end: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bounds = [0, *(np.flatnonzero(is_run_end) + 1), batch.num_rows]
    return (batch.slice(start, stop - start) for start, stop in pairwise(bounds))


def _resolve_records_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path of the records folder under a Hadoop URI."""
    scheme, _, path = f"{uri}/records".partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
