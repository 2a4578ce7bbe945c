"""Lossless CSV reading and writing.

The format is compatible with database bulk loaders: UTF-8 with a header, quotes escaped by
doubling, nulls as empty fields and empty strings as a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# A multiline CSV file is not splittable and is read by a single task, so limit the file size.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new directory of CSV files and return the row count."""
    observation = Observation()
    observed = df.observe(observation, count("*").alias("rows"))
    observed.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_csv``, failing on any record that does not match the schema."""
    # Spark reads even quoted matches of ``nullValue`` as null, so use a value absent from the data.
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
        )
        .csv(path)
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and read it back, raising if the row counts differ."""
    rows_written = write_csv(df, path)
    exported = read_csv(df.sparkSession, path, df.schema)
    if (rows_read := exported.count()) != rows_written:
        raise OSError(f"wrote {rows_written} rows to {path}, but read back {rows_read}")
    return exported
