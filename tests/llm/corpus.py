"""Build small document DataFrames for tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ka to mi re lo an es ün çe ña th er 1 ' . É".split()

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "a",
        " lead",
        "trail  ",
        "tab\tand\r\nbreaks \n\n x",
        "it's we'll 'r",
    ),
    *("no\u00a0break\u00a0 here", "wide\u3000 \u2003 gaps\u0085 "),
    *("e\u0301 \u0301 é", "ΟΔΟΣ İstanbul ǅ", "😀 日本語 テキスト ½ ٣"),
    *("a <|endoftext|> b", "\x1c\x1f  odd\x0b\x0cspace\x00"),
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key salt hash hashes content tie count place first cut line dropped batch shard turn ids "
    "start length fingerprint root sample terms total weight signature prediction score kept "
    "keep_id n_words n_lines removed text_hash window"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, a very long text and duplicate texts, rows and IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 * seed) for seed in range(1, 30)),
        generate_text(0, 40_000),
    ]
    duplicate_row = (100, generate_text(100, 40))
    return [
        *enumerate(texts),
        *(
            duplicate_row,
            duplicate_row,
            (101, duplicate_row[1]),
            (100, generate_text(101, 40)),
        ),
        *(
            (None, duplicate_row[1]),
            (None, generate_text(102, 30)),
            (None, None),
            (-(2**62), generate_text(3, 15)),
        ),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose column name collisions."""
    df = make_df(spark, rows, "doc_id long, text string").repartition(num_partitions)
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )
