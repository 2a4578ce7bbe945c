import math
import struct
from collections import Counter

import pytest
import xxhash

from dimhistory.llm import weighted_sampling
from dimhistory.llm.weighted_sampling import (
    signature_similarity,
    signature_hex,
    weighted_signatures,
)
from tests.llm.corpus import generate_edge_case_documents, documents, generate_text
from tests.support import to_multiset, get_executed_plan, make_df


def weighted_jaccard(left, right):
    left = Counter(left.split())
    right = Counter(right.split())
    return (left & right).total() / (left | right).total()


def reference_weighted_sample(text, sample_index):
    """Return the sampled word and step using the published formulas and the operator's uniform draws."""

    def to_uniform(bits, bit_offset, num_bits):
        return ((bits >> bit_offset) % 2**num_bits + 0.5) / 2**num_bits

    def rank_term(word, weight):
        term_hash = xxhash.xxh64_intdigest(word.encode(), 42)
        first_hash = xxhash.xxh64_intdigest(
            struct.pack("<Q", term_hash ^ sample_index), 42
        )
        second_hash = xxhash.xxh64_intdigest(struct.pack("<Q", first_hash), 42)
        r = -math.log(to_uniform(first_hash, 0, 32) * to_uniform(first_hash, 32, 32))
        c = -math.log(to_uniform(second_hash, 0, 23) * to_uniform(second_hash, 23, 23))
        offset = to_uniform(second_hash, 46, 18)
        step = math.floor(math.log(weight) / r + offset)
        return c / (math.exp(r * (step - offset)) * math.exp(r)), word, step

    return min(rank_term(*term) for term in Counter(text.split()).items())[1:]


def test_collision_rate_approximates_weighted_jaccard(spark):
    base = generate_text(1, 200)
    texts = [
        base,
        f"{base} {base}",
        f"{base[:600]} {generate_text(2, 100)}",
        "x " * 30 + "y",
        "x y y y",
    ]
    signatures = dict(
        weighted_signatures(documents(spark, list(enumerate(texts))), 4000).collect()
    )
    for i, j in [(0, 1), (0, 2), (1, 2), (3, 4), (0, 4)]:
        collision_rate = (
            sum(left == right for left, right in zip(signatures[i], signatures[j]))
            / 4000
        )
        assert collision_rate == pytest.approx(
            weighted_jaccard(texts[i], texts[j]), abs=0.03
        )


def test_signature_collisions_match_reference_implementation(spark):
    texts = [
        generate_text(1, 900) + " ka" * 70,
        f"{generate_text(1, 600)} {generate_text(2, 200)}" + " ka" * 200,
    ]
    signatures = dict(
        weighted_signatures(documents(spark, list(enumerate(texts))), 100).collect()
    )
    expected = [
        reference_weighted_sample(texts[0], i) == reference_weighted_sample(texts[1], i)
        for i in range(100)
    ]
    assert [
        left == right for left, right in zip(signatures[0], signatures[1])
    ] == expected


def test_rank_bound_pruning_does_not_change_signatures(spark, monkeypatch):
    docs_df = documents(spark, generate_edge_case_documents())
    with_pruning = to_multiset(
        weighted_signatures(docs_df).select("doc_id", signature_hex("signature"))
    )
    monkeypatch.setattr(weighted_sampling, "_RANK_BOUND", math.inf)
    assert with_pruning == to_multiset(
        weighted_signatures(docs_df).select("doc_id", signature_hex("signature"))
    )


def test_edge_case_rows_get_full_signatures_without_python_udfs(spark):
    rows = [*generate_edge_case_documents(), (200, "b a\na"), (201, "a a b")]
    signatures_df = weighted_signatures(
        documents(spark, rows), 16, keys=["doc_id", "sample"]
    )
    assert "Python" not in get_executed_plan(signatures_df)
    actual = signatures_df.collect()
    assert len(actual) == len({(doc_id, text or "") for doc_id, text in rows})
    assert all(len(row.signature) == 16 and row["sample"] == "sample" for row in actual)
    by_id = {row.doc_id: row.signature for row in actual}
    assert by_id[0] == by_id[1] == by_id[2] != by_id[200] == by_id[201]


def test_similarity_is_fraction_of_matching_samples(spark):
    pair_df = make_df(
        spark, [([1, -(2**31), 3, 4], [1, 2, 4, 3])], "one array<int>, other array<int>"
    )
    similarity, hex_string = pair_df.select(
        signature_similarity("one", "other"), signature_hex("one")
    ).first()
    assert (similarity, hex_string) == (0.25, "80000001000000008000000380000004")


def test_empty_table_returns_no_signatures(spark):
    assert weighted_signatures(documents(spark, [])).isEmpty()
