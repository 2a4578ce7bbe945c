"""A split-block Bloom filter stored as a DataFrame.

Each key sets a few bits in one block, and each block is one row. The filter is built with an
aggregation and probed with an equi-join, so it never has to fit on one machine. A block takes 40
bytes including its index, or 2.5 bytes per key, for a false positive rate of about 0.15%.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from dimhistory.functions.logic import all_of, filled, is_true

KEYS_PER_BLOCK = 16

# 80 MB of blocks, or 32 million keys. Larger filters are probed with a shuffle join.
MAX_BROADCAST_BLOCKS = 2_000_000

_WORDS = ("word_0", "word_1", "word_2", "word_3")


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on the ``key`` columns. Stores only non-empty blocks out of ``block_count``."""

    key: tuple[str, ...]
    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key_columns: Sequence[str]) -> "BloomFilter":
        """Build a filter from a DataFrame's keys, skipping keys that contain a null."""
        keys_df = df.select(*key_columns).filter(filled(*key_columns))
        sketch = hll_sketch_agg(xxhash64(*key_columns))
        block_count = (
            keys_df.agg(hll_sketch_estimate(sketch)).first()[0] // KEYS_PER_BLOCK + 1
        )
        blocks_df = keys_df.groupBy(
            _block(key_columns, block_count).alias("_block")
        ).agg(
            *(
                bit_or(mask).alias(word)
                for word, mask in _bit_masks(key_columns).items()
            )
        )
        return cls(tuple(key_columns), blocks_df, block_count)

    @property
    def can_be_broadcast(self) -> bool:
        return self.block_count <= MAX_BROADCAST_BLOCKS

    def probe(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the boolean ``output_column``, which is false only for keys that were never added."""
        blocks_df = broadcast(self.blocks) if self.can_be_broadcast else self.blocks
        probe_df = df.withColumn("_block", _block(self.key, self.block_count))
        might_contain = all_of(
            col(word).bitwiseAND(mask) == mask
            for word, mask in _bit_masks(self.key).items()
        )
        return probe_df.join(blocks_df, "_block", "left").select(
            *df.columns, is_true(might_contain).alias(output_column)
        )


def _block(key_columns: Sequence[str], block_count: int) -> Column:
    return pmod(xxhash64(lit("block"), *key_columns), lit(block_count))


def _bit_masks(key_columns: Sequence[str]) -> dict[str, Column]:
    """Return a key's mask for each word: two bits, each selected by six bits of one hash."""
    digest = xxhash64(lit("bits"), *key_columns)
    one = lit(1).cast("bigint")

    def select_bit(index: int) -> Column:
        position = shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", one, position)

    return {
        word: select_bit(2 * i).bitwiseOR(select_bit(2 * i + 1))
        for i, word in enumerate(_WORDS)
    }
