"""Exact deduplication of documents by text, using only built-in DataFrame functions."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from dimhistory.llm.documents import text_bytes, tie_break, unwrap_row, wrap_row
from dimhistory.llm.salting import salted_join
from dimhistory.workspace import materialize

Keep = Literal["smallest", "largest"]


def content_hash(content: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, which, unlike MD5, has no readily available collisions."""
    return unhex(substring(sha2(content, 256), 1, 32))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    hasher: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows with byte-identical text form a group; null text is treated as empty. Hash collisions do
    not merge groups. Exactly one row per group is kept: the one with the smallest or largest
    ``doc_id``. Null ids rank last, and ties on id are broken by a hash of the other columns.
    Empty input returns no rows.
    """
    keyed_df = _with_dedup_keys(docs, hasher)
    # The grouping key includes the text bytes to guard against hash collisions. Map-side partial
    # aggregation means each task shuffles one text per group, regardless of group size.
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    groups_df = keyed_df.groupBy("hash", "content").agg(
        keep_agg("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    # If there are no collisions, the hash alone is a sufficient join key.
    join_keys = ["hash", "content"]
    hash_groups_df = materialize(groups_df.drop("content"))
    if hash_groups_df.groupBy("hash").count().filter("count > 1").isEmpty():
        join_keys, groups_df = ["hash"], hash_groups_df

    joined_df = salted_join(
        keyed_df, groups_df.filter("group_size > 1"), join_keys, "doc_id", "left"
    )
    keep_id = coalesce("keep_id", "doc_id")
    row_num = row_number().over(
        Window.partitionBy(*join_keys, "salt", "doc_id").orderBy("tie")
    )
    return unwrap_row(
        joined_df.withColumn(
            "kept", col("doc_id").eqNullSafe(keep_id) & (row_num == 1)
        ),
        keep_id=keep_id,
        group_size=coalesce("group_size", lit(1)),
        kept=col("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    hasher: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their original columns.

    Dropped rows need no annotation, so this takes one scan and one aggregation. Each task shuffles
    one row per group regardless of group size, even if all rows in the group share an id.
    """
    id_order = {"smallest": col, "largest": bitwise_not}[keep]("doc_id")
    sort_key = struct(isnull("doc_id"), id_order, "tie")
    # Shuffle the text only once, in the grouping key. The row just records whether it was null.
    has_text = isnotnull("row.text")
    row_without_text = col("row").withField("text", when(has_text, ""))
    deduped_df = (
        _with_dedup_keys(docs, hasher)
        .groupBy("hash", "content")
        .agg(min_by(row_without_text, sort_key).alias("row"))
    )
    return unwrap_row(deduped_df, text=when(has_text, col("content").cast("string")))


def _with_dedup_keys(docs: DataFrame, hasher: Callable[[Column], Column]) -> DataFrame:
    content = text_bytes("row.text")
    return wrap_row(docs).withColumns(
        {
            "doc_id": col("row.doc_id"),
            "content": content,
            "hash": hasher(content),
            "tie": xxhash64(tie_break(), isnull("row.text")),
        }
    )
