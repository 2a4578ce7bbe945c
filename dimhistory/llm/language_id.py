"""Language identification with a byte-level convolutional network trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from dimhistory.llm.batches import split_batches, limit_arrow_batch_size
from dimhistory.llm.byte_network import (
    PADDING,
    WINDOW_BYTES,
    ByteNetwork,
    to_byte_windows,
)
from dimhistory.llm.documents import text_bytes, unwrap_row, text_or_empty, wrap_row

UNDETERMINED = "und"
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A classifier network and the language label of each class. Well under a megabyte in size."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's most likely language and its probability averaged over all bytes."""
        windows, window_counts = to_byte_windows(texts)
        window_lengths = (windows != PADDING[0]).sum(axis=1, keepdims=True).clip(min=1)
        weighted_probs = self.network.probabilities(windows) * window_lengths
        totals = np.add.reduceat(
            weighted_probs, np.cumsum(window_counts) - window_counts
        )
        languages = pa.array(self.languages).take(totals.argmax(axis=1))
        scores = np.round(totals.max(axis=1) / totals.sum(axis=1), 6)
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_df: DataFrame,
    sample_size: int = 20_000,
    num_filters: int = 16,
    steps: int = 600,
) -> LanguageModel:
    """Train on the rows whose ``lang`` is not null and whose ``text`` contains a letter.

    The network is fitted on one window from each of at most ``sample_size`` documents, sampled by
    hash and stratified equally across languages. ``num_filters`` is per kernel width; increase it
    and ``steps`` for dozens of languages. Training is deterministic regardless of row order. With
    no eligible rows, the model has no languages. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    eligible_df = labelled_df.filter(isnotnull("lang") & _has_letter("text"))
    sample_hash = xxhash64("doc_id", "text")
    scaled_hash = sample_hash / 2.0**64
    lang_stats = (
        eligible_df.groupBy("lang")
        .agg(count("*"), F.min(scaled_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not lang_stats:
        return LanguageModel((), None)

    # Approximate each row's zero-based rank in a random ordering within its language.
    lang_names, *stat_arrays = (lit(list(values)) for values in zip(*lang_stats))
    doc_count, min_scaled_hash = (
        map_from_arrays(lang_names, values)[col("lang")] for values in stat_arrays
    )
    approx_rank = (scaled_hash - min_scaled_hash) * doc_count
    num_offsets = greatest(octet_length("text") - WINDOW_BYTES + 1, lit(1))
    window = substring(
        text_bytes(), pmod(sample_hash, num_offsets).cast("int") + 1, WINDOW_BYTES
    )
    sample = (
        eligible_df.select(approx_rank.alias("turn"), "lang", window.alias("window"))
        .filter(col("turn") <= sample_size / len(lang_stats))
        .distinct()
        .orderBy("turn", "lang")
        .take(sample_size)
    )
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    windows, _ = to_byte_windows([bytes(row.window) for row in sample])
    network = ByteNetwork.train(windows, labels, num_filters, steps)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1 to every row, without a shuffle.

    The prediction uses all windows of the text and no other column. Text that is null or contains
    no letters gets ``und`` with score 0, as does every text if the model has no languages. Ties
    between languages are broken alphabetically. Empty input returns no rows.
    """
    predictions_df = _with_predictions(docs, model)
    return unwrap_row(predictions_df, lang_pred=col("lang_pred"), score=col("score"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep the rows whose text contains a letter and whose language scores at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only the letter check applies.
    """
    if not model.languages:
        return docs.filter(_has_letter("text"))
    is_accepted = _has_letter("row.text") & (col("score") >= min_score)
    return unwrap_row(_with_predictions(docs, model).filter(is_accepted))


def _has_letter(text_col: str) -> Column:
    return text_or_empty(text_col).rlike(r"\p{L}")


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [model.predict(batch["text"].to_pylist()) for batch in batches]
        )

    limit_arrow_batch_size(docs.sparkSession)
    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.languages:
        # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and run it twice.
        model_output = predict.asNondeterministic()(text_bytes("row.text"))
        prediction = when(_has_letter("row.text"), model_output).otherwise(prediction)
    return (
        wrap_row(docs)
        .withColumn("prediction", prediction)
        .select("row", "prediction.*")
    )
