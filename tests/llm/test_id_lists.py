from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dimhistory.llm.id_lists import pack_ids, unpack_ids

LONGS = st.integers(-(2**63), 2**63 - 1) | st.sampled_from(
    [-(2**63), -1, 127, 128, 2**63 - 1]
)


def pack_id_lists(id_lists):
    return pack_ids(
        np.array(list(chain(*id_lists)), np.int64), np.cumsum([0, *map(len, id_lists)])
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(LONGS, min_size=1)), st.integers(0, 3))
def test_id_lists_round_trip_independently_of_preceding_lists(id_lists, offset):
    assert unpack_ids(pack_id_lists(id_lists)[offset:]).tolist() == list(
        chain(*id_lists[offset:])
    )


def test_small_deltas_use_one_byte_per_id_after_the_first():
    (packed,) = pack_id_lists([range(2**40, 2**40 + 12_700, 127)]).to_pylist()
    assert len(packed) == 6 + 99
