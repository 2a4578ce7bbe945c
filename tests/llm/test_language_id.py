import random

import numpy as np
import pytest

from dimhistory.llm.byte_network import ByteNetwork, to_byte_windows
from dimhistory.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import generate_edge_case_documents, documents
from tests.support import to_multiset, make_df

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "aa": ["kat", "mor", "lis"],
    "bb": ["tak", "rom", "sil"],
    "cc": ["жук", "дом", "é"],
}
SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(num_words)
    )


def generate_labelled_rows() -> list[tuple]:
    langs = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 5
    rows = [
        (doc_id, generate_language_text(lang, 30, doc_id), lang)
        for doc_id, lang in enumerate(langs)
    ]
    invalid_rows = [(900, None, "dd"), (901, "12", "dd"), (902, "x", None)]
    return [*rows, rows[0], (None, "kat", "aa"), *invalid_rows]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(spark, generate_labelled_rows(), SCHEMA), sample_size=90, steps=150
    )


def test_gradients_match_finite_differences():
    windows, _ = to_byte_windows([b"one text", b"another, longer one", "é".encode()])
    labels = np.arange(3)
    network = ByteNetwork.train(windows, labels, filters=3, steps=1)

    def compute_loss():
        return -np.log(network.probabilities(windows)[labels, labels]).mean()

    parameters = [*network.kernels, network.weights, network.biases]
    for parameter, gradient in zip(parameters, network.gradients(windows, labels)):
        max_grad_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        parameter.flat[max_grad_index] += 1e-4
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            gradient.flat[max_grad_index], rel=0.02
        )


def test_learns_rare_languages_and_predicts_from_full_text(spark, model):
    rows = [
        (doc_id, generate_language_text(lang, 3, 999))
        for doc_id, lang in enumerate(SYLLABLES)
    ]
    rows += [
        (
            3,
            f"{generate_language_text('aa', 3000)} {generate_language_text('bb', 9000)}",
        ),
        (4, generate_language_text("bb", 9).upper()),
    ]
    predictions = (
        identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "cc", "bb", "bb"]
    assert predictions[3].score == pytest.approx(0.75, abs=0.02)


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    predictions = identify_languages(
        documents(spark, generate_edge_case_documents()), model
    ).collect()
    assert len(predictions) == len(generate_edge_case_documents())
    for row in predictions:
        assert (
            (row.lang_pred != "und")
            == any(map(str.isalpha, row.text or ""))
            == (row.score > 0)
        )
        assert row.score <= 1


def test_training_is_independent_of_row_order(spark, model):
    reordered_df = make_df(spark, generate_labelled_rows()[::-1], SCHEMA).repartition(5)
    retrained_model = train_language_model(reordered_df, sample_size=90, steps=150)
    assert np.array_equal(retrained_model.network.weights, model.network.weights)


def test_learns_languages_with_only_duplicate_rows(spark):
    rows = [(1, "kat", "aa"), (2, "tak", "bb")] * 1000
    assert train_language_model(
        make_df(spark, rows, SCHEMA), 10, steps=1
    ).languages == ("aa", "bb")


def test_filter_drops_mixed_language_and_non_alphabetic_texts_without_modifying_rows(
    spark, model
):
    mixed_text = " ".join(generate_language_text(lang, 300) for lang in ("aa", "bb"))
    docs_df = documents(
        spark,
        [(1, generate_language_text("aa", 9)), (2, mixed_text), (3, "1 2"), (4, None)],
    )
    assert to_multiset(filter_by_language_score(docs_df, model, 0.7)) == to_multiset(
        docs_df.filter("doc_id = 1")
    )


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    spark, model
):
    docs_df = make_df(spark, [(1, "words", None), (2, "12", None)], SCHEMA)
    untrained_model = train_language_model(docs_df)
    assert {
        row.lang_pred for row in identify_languages(docs_df, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in filter_by_language_score(docs_df, untrained_model, 0.5).collect()
    ] == [1]
    assert train_language_model(docs_df.limit(0)) == untrained_model
    assert identify_languages(documents(spark, []), model).isEmpty()
