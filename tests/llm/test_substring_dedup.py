import random
from collections import Counter

import pytest

from dimhistory.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
    window_hashes,
)
from tests.llm.corpus import generate_edge_case_documents, documents, generate_text


def brute_force_substring_dedup(rows, window_size):
    def extract_ngrams(text):
        words = (text or "").encode().split()
        return words, [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(text)[1] if doc_id is not None else []:
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    for doc_id, text in rows:
        words, ngrams = extract_ngrams(text)
        removed_indices = set()
        for i, ngram in enumerate(ngrams):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_indices.update(range(i, i + window_size))
        retained_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), retained_words


@pytest.mark.parametrize(("window", "partitions"), [(13, 1), (5, 7)])
def test_substring_dedup_matches_brute_force(spark, window, partitions):
    rng = random.Random(window)
    passages = [generate_text(seed, rng.randint(3, 60)) for seed in range(500, 530)] + [
        "la " * 40
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(passages, k=4))) for doc_id in range(200, 260)
    ] + generate_edge_case_documents()
    cleaned_df = remove_repeated_passages(
        documents(spark, rows, partitions), window, 20_000
    )
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in cleaned_df.collect()
    ) == Counter(brute_force_substring_dedup(rows, window))


def test_merges_windows_into_maximal_intervals_and_preserves_remaining_whitespace(
    spark,
):
    rows = [
        (1, "a b c  d e"),
        (2, "x\n\ty a b c d e z\nq  b c\n"),
        (3, None),
        (4, " a\tc "),
    ]
    cleaned_rows = (
        remove_repeated_passages(documents(spark, rows), window=2)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned_rows] == [
        rows[0][1],
        "x\n\ty z\nq  ",
        None,
        rows[3][1],
    ]
    assert list(map(tuple, cleaned_rows[1].removed)) == [(2, 7), (9, 11)]


def test_rolling_hash_is_independent_of_window_position():
    words = generate_text(1, 300).encode().split()
    assert (
        window_hashes(words, 13)[:, 200] == window_hashes(words[200:213], 13)[:, 0]
    ).all()


def test_dedup_preserves_columns_and_drops_only_emptied_documents(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, "a b"), (3, "b c d"), (4, None), (5, "")]
    )
    deduped_df = drop_repeated_passages(docs_df, window=2)
    assert deduped_df.columns == docs_df.columns
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "a b c",
        3: "d",
        4: None,
        5: "",
    }
    assert deduped_df.first().n_words == "n_words"


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short")]])
def test_input_without_full_windows_is_unchanged(spark, rows):
    cleaned_df = remove_repeated_passages(documents(spark, rows))
    assert sorted(map(tuple, cleaned_df.select("doc_id", "text").collect())) == rows
