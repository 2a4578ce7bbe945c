"""Weighted MinHash signatures using consistent weighted sampling (Ioffe, 2010).

A document's terms are its words, weighted by term frequency. The probability that two signatures
match at a position equals the weighted Jaccard similarity: the sum of per-term minimum weights
divided by the sum of per-term maximum weights. Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    get,
    inline_outer,
    lit,
    ln,
    lower,
    lpad,
    min_by,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dimhistory.functions.logic import let
from dimhistory.llm.documents import text_or_empty, words

# A sample's minimum rank is exponentially distributed with the total weight as its rate. The
# probability that it exceeds this multiple of its mean is below 1e-12.
_RANK_BOUND = 28.0


def weighted_signatures(
    docs: DataFrame, num_samples: int = 64, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keys`` and ``signature``, an array of ``num_samples`` integers.

    Words must match exactly and their order is ignored. A null or blank text is treated as a single
    empty word, so it matches only other null or blank texts. Rows with the same keys and text are
    deduplicated; rows with the same keys (including nulls) but different text stay separate. Empty
    input returns no rows.

    Terms are aggregated within each task, so only the minimum of each sample is shuffled. No
    shuffle is needed if the input is already partitioned by a subset of the keys.
    """
    doc_keys = [*(f"key_{index}" for index in range(len(keys))), "text_hash"]
    hashed_df = docs.select(
        *keys, xxhash64(text_or_empty()), _sorted_term_hashes()
    ).toDF(*doc_keys, "terms")
    terms_df = hashed_df.select(
        *doc_keys,
        size("terms").alias("total"),
        inline_outer(let(col("terms"), _term_frequencies)),
    )
    samples_df = terms_df.withColumn(
        "sample", explode(sequence(lit(0), lit(num_samples - 1)))
    )
    minhashes_df = (
        _with_log_rank(samples_df)
        .groupBy(*doc_keys, "sample")
        .agg(min_by(F.hash("term", "step"), "log_rank").alias("winner"))
    )
    # Pack the sample index into the high 32 bits so the values sort in sample order.
    packed = shiftleft(col("sample").cast("long"), 32) + col("winner") + 2**31
    signature = transform(
        sort_array(collect_list(packed)),
        lambda value: (value % 2**32 - 2**31).cast("int"),
    )
    signatures_df = minhashes_df.groupBy(*doc_keys).agg(signature).drop("text_hash")
    return signatures_df.toDF(*keys, "signature")


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching signature positions."""
    matches = array_remove(zip_with(left, right, lambda x, y: x == y), False)
    return size(matches) / size(left)


def signature_hex(signature: Column | str) -> Column:
    """Format a signature as a hex string with eight digits per sample."""
    digits = transform(signature, lambda value: lpad(F.hex(value + 2**31), 8, "0"))
    return lower(array_join(digits, ""))


def _sorted_term_hashes() -> Column:
    terms = let(
        words("text"), lambda arr: when(size(arr) > 0, arr).otherwise(lit([""]))
    )
    return sort_array(transform(terms, lambda word: xxhash64(word)))


def _term_frequencies(terms: Column) -> Column:
    """Run-length encode a sorted array as ``term``, ``weight`` (count) and ``place`` (offset)."""
    run_starts = F.filter(
        sequence(lit(0), size(terms) - 1),
        lambda index: ~terms[index].eqNullSafe(get(terms, index - 1)),
    )

    def encode_runs(run_starts: Column) -> Column:
        def encode_run(start: Column, run_index: Column) -> Column:
            weight = coalesce(get(run_starts, run_index + 1), size(terms)) - start
            term = terms[start]
            return struct(
                term.alias("term"), weight.alias("weight"), start.alias("place")
            )

        return transform(run_starts, encode_run)

    return let(run_starts, encode_runs)


def _with_log_rank(samples_df: DataFrame) -> DataFrame:
    """Add ``step`` (the quantized log weight) and ``log_rank`` for each term and sample.

    Each term and sample has deterministic draws r and c from Gamma(2, 1), computed as the negative
    log of a product of two uniform draws, and a uniform offset. Two lower bounds on the rank prune
    most terms: first one that needs no logarithm, then a tight one that only takes the log for r.
    """
    first_hash = xxhash64(col("term").bitwiseXOR(col("sample")))
    hashed_df = samples_df.withColumn("first", first_hash).withColumn(
        "second", xxhash64("first")
    )
    exp_minus_r = _uniform("first", 0, 32) * _uniform("first", 32, 32)
    exp_minus_c = _uniform("second", 0, 23) * _uniform("second", 23, 23)
    r = col("r")
    offset = col("offset")
    weight = col("weight")
    step = when(weight > 1, floor(ln(weight) / r + offset)).otherwise(0)
    log_scale = -r * (col("step") - offset + 1)

    def is_candidate(min_scale: Column) -> Column:
        """Check a lower bound on rank = c * scale, using c >= 1 - exp(-c). Always keep one term."""
        rank_lower_bound = (1 - exp_minus_c) * min_scale
        return (rank_lower_bound * col("total") < _RANK_BOUND) | (col("place") == 0)

    return (
        hashed_df.filter(is_candidate(exp_minus_r / weight))
        .withColumns({"r": -ln(exp_minus_r), "offset": _uniform("second", 46, 18)})
        .withColumn("step", step)
        .filter(is_candidate(exp(log_scale)))
        .withColumn("log_rank", ln(-ln(exp_minus_c)) + log_scale)
    )


def _uniform(hash_column: str, bit_offset: int, count: int) -> Column:
    """Map ``count`` bits of a hash to a uniform value in the open interval (0, 1)."""
    return (
        shiftrightunsigned(hash_column, bit_offset).bitwiseAND(2**count - 1) + 0.5
    ) * 2.0**-count
