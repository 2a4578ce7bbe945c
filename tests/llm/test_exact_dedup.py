from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, shiftright, spark_partition_id

from dimhistory.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from dimhistory.llm.salting import salted_join
from tests.llm.corpus import generate_edge_case_documents, documents
from tests.support import to_multiset, get_executed_plan, make_df, make_session


def brute_force_exact_dedup(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            yield doc_id, text, keep_id, len(ids), i == ids.index(keep_id)


def colliding_hash(content):
    return length(content) % 3


@pytest.mark.parametrize("hasher", [content_hash, colliding_hash])
@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_groups_byte_identical_texts_regardless_of_hash_collisions(
    spark, keep, best, hasher
):
    rows = [
        *generate_edge_case_documents(),
        (200, "é"),
        (201, "e\u0301"),
        (202, "É"),
        (203, "é "),
        (None, "x"),
    ] * 2
    marked_df = mark_exact_duplicates(documents(spark, rows), keep, hasher).fillna(
        "", "text"
    )
    actual_df = marked_df.select("doc_id", "text", "keep_id", "group_size", "kept")
    assert to_multiset(actual_df) == Counter(brute_force_exact_dedup(rows, best))


def test_dedup_keeps_one_full_row_per_text_without_python_udfs(spark):
    docs_df = documents(spark, generate_edge_case_documents())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df
    ) <= to_multiset(docs_df)
    assert deduped_df.count() == len(
        {text or "" for _, text in generate_edge_case_documents()}
    )
    assert "Python" not in get_executed_plan(deduped_df)


@pytest.mark.parametrize(
    ("keep", "hasher"), [("smallest", colliding_hash), ("largest", content_hash)]
)
def test_dedup_returns_rows_marked_as_kept(spark, keep, hasher):
    boundary_rows = [
        (doc_id, text)
        for doc_id in (-(2**63), 2**63 - 1)
        for text in (None, "", "edge")
    ]
    docs_df = documents(spark, generate_edge_case_documents() + boundary_rows).drop(
        "kept", "keep_id"
    )
    marked_df = mark_exact_duplicates(docs_df, keep, hasher).filter("kept")
    expected = to_multiset(marked_df.drop("keep_id", "group_size", "kept"))
    assert to_multiset(drop_exact_duplicates(docs_df, keep, hasher)) == expected


def test_dedup_uses_one_shuffle_and_no_join(spark):
    no_aqe_spark = make_session(spark, {"spark.sql.adaptive.enabled": "false"})
    duplicates_df = no_aqe_spark.range(4000).selectExpr(
        "id % 2 AS doc_id", "string(id % 3) AS text"
    )
    plan = get_executed_plan(drop_exact_duplicates(duplicates_df))
    assert (
        plan.count("Exchange") == 1 and "Join" not in plan and "partial_min_by" in plan
    )


def test_tie_break_on_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, "same", {"no": i}) for i in range(9)]
    schema = "doc_id long, text string, tags map<string, int>"
    (forward_result,), (reversed_result,) = (
        drop_exact_duplicates(make_df(spark, input_rows, schema)).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_salted_join_spreads_hot_key_across_partitions(spark):
    no_aqe_spark = make_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    skewed_df = no_aqe_spark.range(4000).withColumn("key", shiftright("id", 20))
    lookup_df = make_df(no_aqe_spark, [(0, 7)], "key long, answer int")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
    partition_sizes = dict(
        joined_df.filter("answer = 7").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(partition_sizes.values()) == 4000 and max(partition_sizes.values()) < 2000
    )


def test_mark_exact_duplicates_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
