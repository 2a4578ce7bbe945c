"""Text column expressions and helpers for adding temporary columns without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

# Word separators: the same six characters that ``bytes.split`` and ``bytes.strip`` use.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    """Split the text into whitespace-separated words."""
    return regexp_extract_all(text_or_empty(text), lit(f"[^{WHITE_SPACE}]+"), 0)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Build a compact, null-safe join key that distinguishes documents with duplicate ids."""
    return struct(
        col(doc_id).cast("long").alias("doc_id"),
        xxhash64(text_or_empty(text)).alias("text_hash"),
    )


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select the two columns that tasks need: ``doc_id`` as a long and ``text`` as UTF-8 bytes."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )


def wrap_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct so that temporary columns cannot collide with them."""
    return df.select(struct("*").alias("row"))


def unwrap_row(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any columns with the same name."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return wrapped.select(row.alias("row")).select("row.*")


def tie_break() -> Column:
    """Return a deterministic tiebreaker for wrapped documents with the same id and text."""
    return xxhash64(col("row").dropFields("text").cast("string"))
