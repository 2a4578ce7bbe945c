import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from dimhistory.llm import queries, queries_sql
from dimhistory.llm.tokens import ID_TYPE, vocabulary_path
from dimhistory.sources.tables import table_path
from tests.llm.test_tokens import reference_token_ids
from tests.support import to_multiset


def crc(ids):
    return zlib.crc32(np.array(ids, ID_TYPE).tobytes())


@pytest.fixture(scope="module")
def texts(spark, small_tables):
    docs_df = queries.read_documents(spark, small_tables).orderBy("doc_id")
    return dict(docs_df.select("doc_id", "text").collect())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.frequent_line_removal, queries_sql.FREQUENT_LINE_REMOVAL),
        (queries.repeated_passage_removal, queries_sql.REPEATED_PASSAGE_REMOVAL),
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
    ],
    ids=["lines", "passages", "copies"],
)
def test_query_matches_reference_sql(spark, small_tables, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(small_tables, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(sql)
        actual_df = query(spark, small_tables)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def test_packs_full_corpus_with_little_padding(spark, small_tables, texts):
    token_ids_by_doc = dict(
        zip(
            texts,
            reference_token_ids(
                vocabulary_path("word_bpe_49k.json"), texts.values(), 1
            ),
        )
    )
    pieces = queries.packed_pieces(spark, small_tables).collect()
    token_counts = Counter()
    for piece in pieces:
        assert piece.ids_crc32 == crc(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        len({piece.sequence_id for piece in pieces}) <= token_counts.total() // 2048 + 2
    )


def test_token_records_round_trip_in_document_order(spark, small_tables, texts):
    expected_ids = reference_token_ids(
        vocabulary_path("byte_bpe_50k.json"), texts.values(), 2
    )
    offsets = np.cumsum([0, *map(len, expected_ids)]).tolist()
    expected = list(zip(texts, offsets, map(len, expected_ids), map(crc, expected_ids)))
    assert to_multiset(
        queries.token_record_round_trip(spark, small_tables)
    ) == to_multiset(expected)


def test_byte_bpe_matches_reference_tokenizer(spark, small_tables, texts):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    expected_ids = reference_token_ids(
        vocabulary_path("byte_bpe_50k.json"), texts.values(), 0
    )
    expected = [
        (
            doc_id,
            len(token_ids) - 1,
            hash_text(" ".join(map(str, token_ids[:-1]))),
            hash_text(text or ""),
        )
        for (doc_id, text), token_ids in zip(texts.items(), expected_ids)
    ]
    assert to_multiset(
        queries.byte_pair_round_trip(spark, small_tables)
    ) == to_multiset(expected)


def test_exact_duplicates_share_fingerprint_and_component(spark, small_tables, texts):
    rows = queries.near_duplicate_groups(spark, small_tables).collect()
    first_result_by_text = {}
    assert len(rows) == len(texts)
    for doc_id, *result in rows:
        assert result == first_result_by_text.setdefault(texts[doc_id], result)
        assert result[0] == f"{int(result[0], 16):016x}" and result[1] <= doc_id


def test_language_id_is_accurate_on_held_out_documents(spark, large_tables):
    predictions_df = queries.predicted_languages(spark, large_tables)
    labels_df = queries.read_documents(spark, large_tables).select("doc_id", "lang")
    rows = predictions_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
