"""An append-only change log with sequential ids."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from dimhistory.operators.constraints import null_counts, raise_on_violations
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.sources.store import Segment, Store
from dimhistory.spec import DimensionSpec
from dimhistory.versioning.staging import filter_above_watermark
from dimhistory.workspace import scratch_scope

_TABLE = "log"


class ChangeLog:
    """A change log stored at ``root``, created with ``schema`` on the first append.

    Each segment records its maximum timestamp, so a load cycle reads only the files that may
    contain rows above its watermark, regardless of the size of the log.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: DimensionSpec, schema: str
    ):
        self.spark = spark
        self.store = Store(spark, root)
        self.spec = spec
        self.schema = StructType.fromDDL(schema)

    @property
    def last_id(self) -> int:
        """The highest id ever assigned. It does not decrease when rows are compacted or erased."""
        return self.store.properties.get("last_id", 0)

    def exists(self) -> bool:
        return self.store.has(_TABLE)

    def read(self) -> DataFrame:
        return self.store.read_segments(self.store.segments(_TABLE), self.schema)

    def read_above(self, watermark: datetime) -> DataFrame:
        segments = [
            segment
            for segment in self.store.segments(_TABLE)
            if _has_rows_above_watermark(segment, watermark)
        ]
        return filter_above_watermark(
            self.store.read_segments(segments, self.schema), watermark, self.spec
        )

    def adopt(self, path: str) -> "ChangeLog":
        """Register an existing Parquet log without copying or modifying its files."""
        rows = self.store.spark.read.schema(self.schema).parquet(path)
        metric_exprs = [expr.alias(name) for name, expr in self._figures().items()]
        metrics = rows.agg(*metric_exprs).first().asDict()
        with self.store.transaction():
            if self.exists():
                raise FileExistsError(
                    f"there already is a log in {self.store.folder.root}"
                )
            self.store.adopt(_TABLE, path, self.schema, **metrics)
            self._count_on_from(metrics["last_id"])
        return self

    def append(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Append rows atomically, assigning new ids in ``order_by`` order. Duplicates are kept.

        Returns the rows as stored, including any columns that are not in the log schema.
        """
        with scratch_scope(self.spark), self.store.transaction():
            return self._write(add_row_numbers(rows, "id", order_by, self.last_id + 1))

    def append_numbered(self, rows: DataFrame) -> DataFrame:
        """Like ``append``, for rows whose ids are already unique and above ``last_id``."""
        with self.store.transaction():
            return self._write(rows, id_used=count_if(col("id") <= self.last_id))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the log with ``rows`` and return them as stored."""
        with self.store.transaction():
            self.store.create(_TABLE, self.schema)
            return self._write(rows)

    def _write(self, rows: DataFrame, **checks: Column) -> DataFrame:
        """Append a segment in the caller's transaction, raising on any constraint violation."""
        checks |= null_counts(self.spec.required)
        if not self.exists():
            self.store.create(_TABLE, self.schema)
        segment = self.store.extend(_TABLE, rows, **self._figures(), **checks)
        raise_on_violations({rule: segment.figures[rule] for rule in checks})
        self._count_on_from(segment.figures["last_id"])
        return self.store.read_segments([segment], rows.schema)

    def _figures(self) -> dict[str, Column]:
        return {
            "last_id": F.max("id"),
            "newest": F.max(self.spec.sequence).cast("string"),
        }

    def _count_on_from(self, max_id: int | None) -> None:
        self.store.set_properties(last_id=max(self.last_id, max_id or 0))


def _has_rows_above_watermark(segment: Segment, watermark: datetime) -> bool:
    max_timestamp = segment.figures["newest"]
    return (
        max_timestamp is not None and datetime.fromisoformat(max_timestamp) > watermark
    )
