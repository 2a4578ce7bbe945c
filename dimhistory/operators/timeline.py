"""Skew-resistant ordered window functions that distribute hot keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in one task. A timeline first splits hot keys
into ordered slices and runs the window per slice. State needed from other slices, such as the
previous row or the running total, is aggregated to one row per slice and broadcast back. Without
hot keys, a timeline is a regular window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, isnotnull, struct

from dimhistory.operators.folds import WindowFunction, SortDirection
from dimhistory.operators.slices import HOT_KEY, SLICE, find_cuts
from dimhistory.workspace import materialize


class Timeline:
    """A window partitioned by ``key`` and sorted by ``order_by``, with nulls sorting lowest.

    ``order_by`` should be unique within each key. Unless it is small, ``df`` is counted and
    sampled eagerly, so it should be cheap to read. The timeline can then be reused for any
    DataFrame with the same key and sort columns, such as filtered or annotated versions of ``df``.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        descending: bool = False,
    ):
        self.order = SortDirection(tuple(order_by), descending)
        self.cuts = find_cuts(df, key, order_by)
        self.group = (*key, HOT_KEY, SLICE) if self.cuts else tuple(key)
        self.window = Window.partitionBy(*self.group).orderBy(*self.order.sort_keys())

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice columns. Steps between this and ``unsliced`` share one shuffle."""
        if not self.cuts or SLICE in df.columns:
            return df
        sliced_df = self.cuts.assign(df)
        if self.order.descending:
            return sliced_df.withColumn(SLICE, self.cuts.most_per_key - col(SLICE))
        return sliced_df

    def unsliced(self, df: DataFrame) -> DataFrame:
        return df.drop(HOT_KEY, SLICE) if self.cuts else df

    def arranged(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition and sort for the window before its input expressions widen the rows.

        Spark skips both steps if the data already has the required partitioning and ordering.
        """
        partitioned_df = sliced_df.repartition(*self.group)
        return partitioned_df.sortWithinPartitions(*self.group, *self.order.sort_keys())

    def annotate(self, df: DataFrame, **funcs: WindowFunction) -> DataFrame:
        """Add one column per window function."""
        window = self.window
        if not self.cuts:
            return self.arranged(df).withColumns(
                {name: func.within(func.value, window) for name, func in funcs.items()}
            )
        sliced_df = self.sliced(df)
        result_cols = {
            name: func.combine(
                func.within(func.value, window), col(f"_carried.{name}"), window
            )
            for name, func in funcs.items()
        }
        carry_df = broadcast(self._carried(sliced_df, funcs))
        joined_df = self.arranged(sliced_df).join(carry_df, [HOT_KEY, SLICE], "left")
        return joined_df.withColumns(result_cols).select(
            *dict.fromkeys([*df.columns, *funcs])
        )

    def _carried(
        self, sliced_df: DataFrame, funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        """Compute carry-over values, one row per hot-key slice (at most about ``MAX_SLICES``)."""
        window = Window.partitionBy(HOT_KEY).orderBy(SLICE)
        carry_cols = [
            func.across(col(name), window).alias(name) for name, func in funcs.items()
        ]
        return materialize(
            sliced_df.filter(isnotnull(HOT_KEY))
            .groupBy(HOT_KEY, SLICE)
            .agg(
                *(func.summary(self.order).alias(name) for name, func in funcs.items())
            )
            .select(HOT_KEY, SLICE, struct(*carry_cols).alias("_carried"))
        )


def annotate(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **funcs: WindowFunction
) -> DataFrame:
    """Build an ascending timeline for ``df`` and add one column per window function in one pass."""
    return Timeline(df, key, order_by).annotate(df, **funcs)
