import random
from collections import Counter

import pytest

from dimhistory.llm.line_dedup import (
    LineFrequencyStore,
    hash_lines,
    remove_frequent_lines,
    strip_lines,
)
from dimhistory.workspace import materialize
from tests.llm.corpus import generate_edge_case_documents, documents
from tests.support import to_multiset, get_executed_plan

LINES = [
    "Menu",
    " menu\r",
    "MENU\t",
    "É",
    "é",
    "\u00a0menu",
    "",
    " ",
    *map(str, range(40)),
]


def brute_force_line_dedup(rows, min_documents):
    def normalize_line(line):
        return line.encode().strip().lower()

    doc_frequency = Counter()
    for _, text in rows:
        doc_frequency.update(set(map(normalize_line, (text or "").split("\n"))) - {b""})
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_frequency[normalize_line(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 4])
def test_line_dedup_matches_brute_force_for_any_batch_count(spark, batches):
    rng = random.Random(1)
    rows = [
        (doc_id, "\n".join(rng.choices(LINES, k=rng.randint(1, 8))))
        for doc_id in range(200, 240)
    ]
    rows += [
        *generate_edge_case_documents(),
        (300, "own\n" * 50),
        (301, "menu\nkept\n" * 30_000),
    ]
    cleaned_df = remove_frequent_lines(documents(spark, rows), 4, batches)
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == Counter(brute_force_line_dedup(rows, 4))


def test_store_compacts_runs_survives_restart_and_skips_already_frequent_lines(
    spark, tmp_path
):
    def count_run_rows(run):
        return spark.read.parquet(str(tmp_path / "runs" / run)).count()

    for batch_id in [0, 1, 1, 2, 3]:
        store = LineFrequencyStore(spark, str(tmp_path), min_documents=2)
        docs_df = documents(spark, [(batch_id, f"footer\nstory {batch_id}")], 1)
        store.add(hashed_df := materialize(hash_lines(docs_df)), batch_id)
    assert [list(map(count_run_rows, level)) for level in store.levels] == [[1], [4]]
    assert strip_lines(docs_df, hashed_df, store).first().text == "story 3"
    assert store.frequent().count() == 1
    assert "Exchange" not in get_executed_plan(store.frequent())
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
    with pytest.raises(ValueError, match="counts up to 2"):
        LineFrequencyStore(spark, str(tmp_path), min_documents=3)


def test_line_dedup_handles_empty_input(spark):
    assert remove_frequent_lines(documents(spark, [])).isEmpty()
