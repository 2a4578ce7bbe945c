import base64
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from dimhistory.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    merge_bytes,
    merge_chunk_boundaries,
)
from dimhistory.llm.tokens import vocabulary_path
from tests.llm.corpus import generate_edge_case_documents, documents
from tests.support import make_df

RANKS = "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def ranks():
    lines = map(bytes.split, Path(vocabulary_path(RANKS)).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return ByteBpe(spark, vocabulary_path(RANKS))


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(2**15, 256), (40, 16), (7, 0)])
def test_encode_matches_tiktoken_and_round_trips(
    spark, vocabulary, plain, chunk_chars, overlap
):
    rows = [
        *generate_edge_case_documents(),
        (200, "ab" * 2000 + " " * 300 + "'re" * 99),
        (201, "7" * 500),
    ]
    encoded_df = vocabulary.encode(documents(spark, rows), chunk_chars, overlap)
    actual = encoded_df.withColumn("decoded", vocabulary.decode("ids")).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded.decode()) for row in actual
    ) == Counter(
        (doc_id, tuple(plain.encode_ordinary(text or "")), text or "")
        for doc_id, text in rows
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text(st.characters(max_codepoint=0x52F)) | st.text("aab e"))
def test_merge_bytes_matches_tiktoken(ranks, plain, text):
    pretokens = regex.findall(SPLIT_PATTERN, text)
    ids = [
        rank for pretoken in pretokens for rank in merge_bytes(pretoken.encode(), ranks)
    ]
    assert ids == plain.encode_ordinary(text)


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, SPLIT_PATTERN.replace(r" ?\p{N}+", r"\d{1,3}")]
)
@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.text("'rel 1\n.", min_size=10, max_size=60),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_merged_chunk_boundaries_match_single_scan(pattern, text, step, overlap):
    pattern = regex.compile(pattern)

    def find_boundaries(start, stop):
        return start + np.cumsum([0, *map(len, pattern.findall(text[start:stop]))])

    chunk_boundaries = [
        find_boundaries(start, start + step + overlap)
        for start in range(0, len(text) - overlap, step)
    ]
    assert (
        merge_chunk_boundaries(pattern, text, chunk_boundaries).tolist()
        == find_boundaries(0, None).tolist()
    )


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, vocabulary, ranks):
    ids_df = make_df(
        spark, [([ranks[b"\xc3"]],), (None,), ([],)], "ids array<int>"
    ).coalesce(1)
    decoded = ids_df.select(vocabulary.decode("ids")).collect()
    assert [row[0] for row in decoded] == [b"\xc3", None, b""]
    with pytest.raises(PythonException):
        make_df(spark, [([99_999],)], "ids array<int>").select(
            vocabulary.decode("ids")
        ).collect()


def test_encode_handles_empty_input(spark, vocabulary):
    assert vocabulary.encode(documents(spark, [])).isEmpty()
