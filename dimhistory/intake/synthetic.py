"""Synthetic users and updates for test environments and load tests.

The same seed produces the same rows regardless of partitioning.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, when

from dimhistory.functions.draws import SeededRandom
from dimhistory.functions.times import day_of
from dimhistory.intake.records import stamp_ingest_time, stamp_update_time
from dimhistory.operators.sampling import sample_rows
from dimhistory.users import IMAGE_COLUMNS, TRACKED_COLUMNS

# Birthdays and sign-up times are uniformly distributed over these ranges.
BIRTHDAY_RANGE = (datetime(1980, 1, 1), datetime(2015, 1, 1))
SIGNUP_RANGE = (datetime(2025, 1, 1), datetime(2026, 3, 15))

# Number of rows per update in synthetic traffic.
ROWS_PER_UPDATE = 10

# Reserved example domains, so no synthetic address can reach a real recipient.
DOMAINS = ("example.com", "example.net", "example.org")

_SYLLABLES = [
    consonant + vowel for consonant in "bdfghjklmnprstvz" for vowel in "aeiou"
]
_FIRST_NAME_ENDINGS = ("na", "ra", "el", "in", "o", "th", "s", "lia")
_LAST_NAME_ENDINGS = ("son", "berg", "ton", "ley", "ski", "man", "dez", "wood")

_ROWS_PER_TASK = 2_000_000


def random_tracked_values(rng: SeededRandom) -> dict[str, Column]:
    """Generate an independent random value for each tracked field."""

    def random_stem(salt: str) -> Column:
        return concat(
            rng.word(f"{salt} 1", _SYLLABLES), rng.word(f"{salt} 2", _SYLLABLES)
        )

    def random_name(salt: str, suffixes: tuple[str, ...]) -> Column:
        prefix = rng.word(f"{salt} 1", [syllable.title() for syllable in _SYLLABLES])
        return concat(
            prefix, rng.word(f"{salt} 2", _SYLLABLES), rng.word(salt, suffixes)
        )

    local_part = concat_ws(
        ".", random_stem("mailbox"), random_stem("alias"), rng.below("number", 10_000)
    )
    return {
        "first_name": random_name("first name", _FIRST_NAME_ENDINGS),
        "last_name": random_name("last name", _LAST_NAME_ENDINGS),
        "email": concat_ws("@", local_part, rng.word("domain", DOMAINS)),
    }


def random_user_image(rng: SeededRandom) -> dict[str, Column]:
    """Generate the columns of a new user's initial row image."""
    signup_time = rng.moment("sign-up", *SIGNUP_RANGE)
    return {
        "user_id": rng.uuid("user"),
        **random_tracked_values(rng),
        "birthday": day_of(rng.moment("birthday", *BIRTHDAY_RANGE)),
        "created_at": signup_time,
        "updated_at": signup_time,
    }


def choose_fields_to_update(rng: SeededRandom) -> dict[str, Column]:
    """Return an update flag per tracked field. One, two or three fields are equally likely."""
    num_fields = rng.below("fields", 3) + 1
    chosen_index = rng.below("field", 3)
    # With three fields, one index defines the subset: the only field included or excluded.
    return {
        name: (num_fields == 3) | ((num_fields == 1) == (chosen_index == index))
        for index, name in enumerate(TRACKED_COLUMNS)
    }


def generate_users(
    spark: SparkSession, count: int, seed: int, now: Column, first_row: int = 1
) -> DataFrame:
    """Generate ``count`` timestamped initial images, each determined by the seed and ``row_no``."""
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    rows = spark.range(first_row, first_row + count, numPartitions=num_partitions).toDF(
        "row_no"
    )
    images = rows.withColumns(random_user_image(SeededRandom(seed, "row_no")))
    return stamp_ingest_time(images.select("row_no", *IMAGE_COLUMNS), now)


def num_updates_for(num_rows: int) -> int:
    """Return the number of updates to generate: a tenth of ``num_rows``, but at least one."""
    return max(1, num_rows // ROWS_PER_UPDATE)


def generate_updates(log: DataFrame, count: int, seed: int, now: Column) -> DataFrame:
    """Sample ``count`` log rows, regenerate one to three tracked fields and set new timestamps.

    Any row can be sampled, not just a user's latest, so an update may restore old values.
    ``source_id`` identifies the sampled row and ``redrawn`` lists the regenerated fields.
    """
    # Offset the seed; otherwise updating a generated row would reproduce its existing values.
    rng = SeededRandom(seed + 1, "id")
    update_flags = choose_fields_to_update(rng)
    values = {
        name: when(update_flags[name], new_value).otherwise(col(name))
        for name, new_value in random_tracked_values(rng).items()
    }
    updated_fields = concat_ws(
        ",", *(when(flag, name) for name, flag in update_flags.items())
    )
    updates = sample_rows(log, count, seed).withColumns(values)
    return stamp_update_time(
        updates.select(
            col("id").alias("source_id"),
            updated_fields.alias("redrawn"),
            *IMAGE_COLUMNS,
        ),
        now,
    )
