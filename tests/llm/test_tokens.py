import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from dimhistory.llm import batches
from dimhistory.llm.tokens import ID_TYPE, DocumentEncoder, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

EDGE_CASE_CHARACTERS = (
    " \n\t\r\x0b\x1c\x85\u00a0\u1680\u180e\u2003\u3000aAs'1.=\u0338é\u0301\u0344İ日😀"
)


def reference_token_ids(
    path: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def encode_token_ids(
    encoder: DocumentEncoder, texts: list[str | None]
) -> list[list[int]]:
    encoded = encoder.encode(pa.array([(text or "").encode() for text in texts]))
    return [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    path = vocabulary_path(name)
    encoder = DocumentEncoder(spark, path, 7)
    tokenizer = Tokenizer.from_file(path)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 5000)]
    assert encoder.by_word
    assert (
        encode_token_ids(encoder, texts)
        == encode_token_ids(encoder, texts)
        == reference_token_ids(path, texts, 7)
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(st.text(EDGE_CASE_CHARACTERS) | st.text(), min_size=1))
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert encode_token_ids(encoder, texts) == expected

    assert_matches_tokenizer()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    path = str(tmp_path / "prefixed.json")
    texts = ["one\ntwo\tthree"]
    tokenizer.save(path)
    assert encode_token_ids(
        DocumentEncoder(spark, path, 0), texts
    ) == reference_token_ids(path, texts, 0)


def test_split_batches_limits_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 100)
    texts = ["x" * size for size in (10, 500, 10, 10, 60, 60, 0)]
    chunks = list(batches.split_batches([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert all(chunk.nbytes <= 100 or chunk.num_rows == 1 for chunk in chunks)
