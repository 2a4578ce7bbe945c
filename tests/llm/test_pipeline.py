from pathlib import Path

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from dimhistory.sources.tables import table_path
from dimhistory.workspace import materialize, get_shared_folder
from tests.llm.corpus import generate_edge_case_documents, documents, generate_text
from tests.support import to_multiset


def create_labelled_documents(spark, rows):
    return documents(spark, rows).withColumns(
        {"lang": when(col("doc_id") > 1, "xx"), "n_chars": length("text").cast("long")}
    )


def test_each_stage_removes_expected_content(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 2000)
    rows = [
        *(
            (1, generate_text(3, 80)),
            (2, "12 34"),
            (3, generate_text(4, 50)),
            (4, generate_text(4, 50)),
        ),
        *(
            (5, long_text),
            (6, f"{long_text} more"),
            (7, f"{generate_text(5, 90)} {passage}"),
        ),
        *((8, f"{passage} {generate_text(6, 90)}"), (9, passage)),
    ]
    docs_df, doc_ids_by_stage = create_labelled_documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        stage_input_df, docs_df = docs_df, materialize(stage(spark, docs_df, "unused"))
        doc_ids_by_stage[name] = {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
        assert name == "packing" or docs_df.dtypes == stage_input_df.dtypes
    assert doc_ids_by_stage == {
        "language_id": {1, 3, 4, 5, 6, 7, 8, 9},
        "exact_dedup": {1, 4, 5, 6, 7, 8, 9},
        "near_dedup": {1, 4, 5, 7, 8, 9},
        "substring_dedup": {1, 4, 5, 7, 8},
        "packing": {1, 4, 5, 7, 8},
    }
    expected = dict(rows) | {8: generate_text(6, 90)}
    for row in stage_input_df.collect():
        assert (row.text, row.n_chars) == (
            expected[row.doc_id],
            len(expected[row.doc_id]),
        )


@pytest.mark.parametrize(
    "rows", [generate_edge_case_documents(), []], ids=["awkward", "empty"]
)
def test_pipeline_handles_edge_case_and_empty_inputs(spark, tmp_path, rows):
    create_labelled_documents(spark, rows).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(pieces) == bool(rows)
    total_tokens = sum(piece.doc_tokens for piece in pieces if piece.start == 0)
    assert sum(piece.length for piece in pieces) == total_tokens


def test_pipeline_leaves_only_final_output_in_shared_folder(spark, tmp_path):
    source_path = table_path(str(tmp_path), "documents")
    create_labelled_documents(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(5)]
    ).write.parquet(source_path)
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
    assert pieces_df.count() == spark.read.parquet(source_path).count() == 5


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [3, 3, None]),
        ("exact_dedup", [2, 3]),
        ("near_dedup", [1, 3]),
        ("substring_dedup", [1, 2, 3, 3, None]),
        ("packing", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(spark, name, expected):
    text = generate_text(1, 40)
    docs_df = create_labelled_documents(
        spark, [(1, None), (2, ""), (3, text), (3, text), (None, text)]
    )
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    )
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == expected
    assert name == "packing" or to_multiset(result_df) <= to_multiset(docs_df)
