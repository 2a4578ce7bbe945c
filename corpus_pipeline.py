"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES TARGET

Each stage's output is materialized as Parquet in the shared directory and read by the next stage.
This truncates the lineage, so executor loss only triggers recomputation within the current stage.

Every stage returns empty output for empty input and processes texts of any length without
truncation. All but the last pass extra columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dimhistory import build_session
from dimhistory.files import ScratchFolder
from dimhistory.llm import queries
from dimhistory.llm.exact_dedup import drop_exact_duplicates
from dimhistory.llm.language_id import filter_by_language_score
from dimhistory.llm.simhash import drop_near_duplicates
from dimhistory.llm.substring_dedup import drop_repeated_passages
from dimhistory.workspace import scratch_scope, get_shared_folder

# Keep a document if a single language accounts for at least half of it.
MIN_LANGUAGE_SCORE = 0.5


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no dominant language known to the model.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but still
    scored. Duplicate rows and rows with a null id are also scored as usual.
    """
    return filter_by_language_score(
        docs, queries.train_corpus_language_model(docs), MIN_LANGUAGE_SCORE
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the single row with the largest id.

    Null text is treated as an empty string, and null ids rank last.
    """
    return drop_exact_duplicates(docs, queries.DEDUP_KEEP_POLICY)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the single row with the smallest id per SimHash cluster.

    Null and blank texts belong to the same cluster, and null ids rank last.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents this leaves empty.

    Null texts, short texts and rows with a null id are unchanged. Rows that share an id are not
    deduplicated against each other. ``n_chars`` is recomputed if present, and is null for null text.
    """
    deduped_df = drop_repeated_passages(docs, queries.PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences, returning one row per document chunk.

    All rows are packed, including duplicates and rows with a null id. Null or empty text is encoded
    as a single EOS token.
    """
    return queries.pack_training_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Once a stage's output is written, its scratch tables and the previous stage's output are deleted.
    The shared directory therefore holds at most two copies of the corpus, and only the packed chunks
    remain at the end.
    """
    docs = queries.read_documents(spark, sf_dir)
    previous_dir = None
    for _, stage in STAGES:
        output_dir = ScratchFolder(spark, get_shared_folder(spark))
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(output_dir.root)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result_df.schema).parquet(output_dir.root)
        previous_dir = output_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Pack a table of documents for training."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.target)
