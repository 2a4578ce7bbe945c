"""Predefined reports that run the corpus operators on ``documents`` with production settings.

Each takes a Spark session and the input table directory. Texts and token ids are reported as
digests, so two runs can be compared without storing their full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from dimhistory.llm.byte_bpe import ByteBpe
from dimhistory.llm.documents import text_or_empty, words
from dimhistory.llm.exact_dedup import mark_exact_duplicates
from dimhistory.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from dimhistory.llm.line_dedup import remove_frequent_lines
from dimhistory.llm.packing import pack_documents
from dimhistory.llm.simhash import group_near_duplicates
from dimhistory.llm.substring_dedup import remove_repeated_passages
from dimhistory.llm.token_records import read_token_records, write_token_records
from dimhistory.llm.tokens import ID_TYPE, DocumentEncoder, vocabulary_path
from dimhistory.sources.tables import table_path
from dimhistory.workspace import new_shared_path

SEQUENCE_TOKENS = 2048
FREQUENT_LINE_DOCUMENTS = 10
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
PASSAGE_WORDS = 13
DEDUP_KEEP_POLICY = "largest"
FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a document is in the fold held out from training. False for null ids."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0)


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents that are not held out."""
    return train_language_model(docs.filter(~is_held_out()))


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents using the end-of-word BPE vocabulary, with each piece's ids and their CRC-32."""
    encoder = DocumentEncoder(
        docs.sparkSession, vocabulary_path("word_bpe_49k.json"), end_id=1
    )
    pieces_df = pack_documents(docs, encoder, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position after packing the corpus into 2,048-token sequences."""
    return pack_training_documents(read_documents(spark, data_dir)).drop("ids")


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts and text digests after removing lines found in ten or more documents."""
    cleaned_df = remove_frequent_lines(
        read_documents(spark, data_dir), FREQUENT_LINE_DOCUMENTS
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty(), "kept")
    )


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token records and report what is read back for each document."""
    encoder = DocumentEncoder(spark, vocabulary_path("byte_bpe_50k.json"), end_id=2)
    path = new_shared_path(spark, "token-records")
    write_token_records(read_documents(spark, data_dir), encoder, path)
    return read_token_records(spark, path).select(
        "doc_id",
        "start",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its component (Hamming distance <= 4)."""
    groups_df = group_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word counts and text digests after removing 13-word passages seen in earlier documents."""
    cleaned_df = remove_repeated_passages(
        read_documents(spark, data_dir), PASSAGE_WORDS
    )
    remaining_text = array_join(words("text"), " ")
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_text, "kept")
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, then decode the token ids."""
    tokenizer = ByteBpe(spark, vocabulary_path("byte_bpe_50k.tiktoken"))
    return tokenizer.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " "), "ids"),
        _sha256(tokenizer.decode("ids"), "decoded"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% held-out fold."""
    docs = read_documents(spark, data_dir)
    predictions_df = identify_languages(docs, train_corpus_language_model(docs))
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate group size and which copy is kept (the most recently added)."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", _sha256(text_or_empty(), "text")
    )
    marked_df = mark_exact_duplicates(docs, DEDUP_KEEP_POLICY)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _sha256(value: Column, prefix: str) -> Column:
    return sha2(value, 256).alias(f"{prefix}_sha256")
