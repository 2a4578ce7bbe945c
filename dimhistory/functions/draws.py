"""Deterministic pseudorandom column expressions.

Each value is a hash of the seed, a salt and the row id. Unlike ``F.rand``, it does not depend on
row order or partitioning, so a retried task produces the same values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    md5,
    pmod,
    split,
    xxhash64,
)

from dimhistory.functions.times import instant, seconds


@dataclass(frozen=True)
class SeededRandom:
    """Random generator keyed by the ``row_id`` column. Different salts give independent values."""

    seed: int
    row_id: str

    def bits(self, salt: str) -> Column:
        """Return a uniform 64-bit hash. Distinct ``bigint`` ids never collide."""
        return xxhash64(lit(f"{self.seed}:{salt}"), self.row_id)

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a random integer in ``[0, bound)``."""
        return pmod(self.bits(salt), lit(bound))

    def word(self, salt: str, words: Sequence[str]) -> Column:
        """Return a random choice from ``words``, which must not contain spaces."""
        choices = split(lit(" ".join(words)), " ")
        return get(choices, self.below(salt, len(words)).cast("int"))

    def moment(self, salt: str, start: datetime, end: datetime) -> Column:
        """Return a random timestamp in ``[start, end)`` at one-second granularity."""
        return instant(start) + seconds(1) * self.below(
            salt, int((end - start).total_seconds())
        )

    def uuid(self, salt: str) -> Column:
        """Return a lowercase version 4 UUID."""
        digest = md5(concat_ws(":", lit(f"{self.seed}:{salt}"), self.row_id))
        return concat_ws(
            "-",
            digest.substr(1, 8),
            digest.substr(9, 4),
            concat(lit("4"), digest.substr(14, 3)),
            concat(self.word(f"{salt} variant", "89ab"), digest.substr(18, 3)),
            digest.substr(21, 12),
        )
