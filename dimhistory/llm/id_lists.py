"""Delta and varint encoding for ascending id lists, as used in search index posting lists.

Each list stores its first id followed by the deltas between consecutive ids. Each value is written
in 7-bit groups, least significant first, with the continuation bit set on all but the last byte.
Any int64 values round-trip in any order; unsorted input just compresses less well.
"""

import numpy as np
import pyarrow as pa

from dimhistory.llm.batches import unflatten_bytes, flatten_bytes

_VARINT_PAYLOAD_BITS = 7
_CONTINUATION_BIT = np.uint8(1 << _VARINT_PAYLOAD_BITS)
# The smallest values that need two bytes, three bytes and so on.
_VARINT_LENGTH_THRESHOLDS = np.array(
    [1 << bits for bits in range(_VARINT_PAYLOAD_BITS, 64, _VARINT_PAYLOAD_BITS)],
    np.uint64,
)


def pack_ids(ids: np.ndarray, list_offsets: np.ndarray) -> pa.Array:
    """Encode each id list as a binary value. Strictly increasing ``list_offsets`` delimit the lists."""
    deltas = np.diff(ids, prepend=0)
    deltas[list_offsets[:-1]] = ids[list_offsets[:-1]]
    deltas = deltas.view(np.uint64)
    sizes = _VARINT_LENGTH_THRESHOLDS.searchsorted(deltas, side="right") + 1
    varint_offsets = np.cumulative_sum(sizes, include_initial=True)
    encoded = (deltas.repeat(sizes) >> _varint_shifts(varint_offsets)).astype(
        np.uint8
    ) | _CONTINUATION_BIT
    encoded[varint_offsets[1:] - 1] &= ~_CONTINUATION_BIT
    return unflatten_bytes(encoded, varint_offsets[list_offsets])


def unpack_ids(packed: pa.Array) -> np.ndarray:
    """Decode the packed lists into a single flat array of ids."""
    encoded, list_byte_offsets = flatten_bytes(packed)
    varint_offsets = np.r_[0, np.flatnonzero(encoded < _CONTINUATION_BIT) + 1]
    deltas = np.add.reduceat(
        (encoded & ~_CONTINUATION_BIT) << _varint_shifts(varint_offsets),
        varint_offsets[:-1],
    ).view(np.int64)
    list_offsets = varint_offsets.searchsorted(list_byte_offsets)
    prefix_sums = np.cumulative_sum(deltas, include_initial=True)
    return prefix_sums[1:] - prefix_sums[list_offsets[:-1]].repeat(
        np.diff(list_offsets)
    )


def _varint_shifts(offsets: np.ndarray) -> np.ndarray:
    """Return the bit shift for each byte of the varints delimited by ``offsets``."""
    byte_positions = np.arange(offsets[-1]) - offsets[:-1].repeat(np.diff(offsets))
    return (byte_positions * _VARINT_PAYLOAD_BITS).view(np.uint64)
