"""Synthetic traffic in cycles: a batch of new users, then updates that may copy any earlier row.

An update can copy another update, so rows form dependency chains. Because every random value is a
hash of a row id, each update can resolve its own chain independently. This allows all cycles to be
generated in one distributed job.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    equal_null,
    isnull,
    lit,
    struct,
    when,
)

from dimhistory.functions.draws import SeededRandom
from dimhistory.functions.times import instant, microseconds, seconds
from dimhistory.intake import synthetic
from dimhistory.intake.records import stamp_ingest_time, stamp_update_time
from dimhistory.operators.keyed import lookup_join
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.users import IMAGE_COLUMNS, TRACKED_COLUMNS
from dimhistory.workspace import materialize_with_metrics

# Interval between cycles, in seconds.
CYCLE_SECONDS = 30


@dataclass(frozen=True)
class TrafficGenerator:
    """Generates ``cycles`` batches, each with ``users`` new users and a tenth as many updates.

    Row ids start after ``last_id``.
    """

    users: int
    cycles: int
    seed: int
    clock: datetime
    last_id: int

    def rows(self, log: DataFrame) -> DataFrame:
        """Generate the rows to append to ``log``, each with a 1-based ``row_no`` and ``cycle``.

        Updates also have ``source_id`` (the copied row) and ``redrawn_fields`` (the number of
        regenerated fields).
        """
        num_rows = self.cycles * self._cycle_rows()
        first_id = self.last_id + 1
        generated = synthetic.generate_users(
            log.sparkSession, num_rows, self.seed, lit(None), first_id
        )
        numbered = generated.withColumnRenamed("row_no", "id").select(
            "id", *IMAGE_COLUMNS
        )
        is_update = self._is_update(col("id"))

        row_no = col("id") - self.last_id
        cycle_index = call_function("div", row_no - 1, lit(self._cycle_rows()))
        now = (
            instant(self.clock)
            + seconds(CYCLE_SECONDS) * cycle_index
            + microseconds(row_no)
        )
        users = stamp_ingest_time(numbered.filter(~is_update), now)
        updates = stamp_update_time(
            self._updates(numbered.filter(is_update).select("id"), log), now
        )
        return users.unionByName(updates, allowMissingColumns=True).withColumns(
            {"row_no": row_no, "cycle": cycle_index + 1}
        )

    def _cycle_rows(self) -> int:
        return self.users + synthetic.num_updates_for(self.users)

    def _is_update(self, row_id: Column) -> Column:
        offset_in_cycle = (row_id - self.last_id - 1) % self._cycle_rows()
        return (row_id > self.last_id) & (offset_in_cycle >= self.users)

    def _updates(self, update_ids: DataFrame, log: DataFrame) -> DataFrame:
        # Existing ids have gaps, so sample by contiguous positions that end at ``last_id``.
        num_existing = log.count()
        existing = log.select("id", struct(*IMAGE_COLUMNS).alias("old"))
        existing = add_row_numbers(
            existing, "place", ["id"], self.last_id - num_existing + 1, num_existing
        )
        chains = self._follow_chains(update_ids, num_existing)
        joined = lookup_join(
            chains, existing.withColumnRenamed("id", "old_id"), ["place"]
        )

        initial_image = synthetic.random_user_image(SeededRandom(self.seed, "place"))
        root = coalesce(
            "old", struct(*(initial_image[name].alias(name) for name in IMAGE_COLUMNS))
        )
        image = {name: col("root")[name] for name in IMAGE_COLUMNS}
        for name in TRACKED_COLUMNS:
            new_value = synthetic.random_tracked_values(
                SeededRandom(self.seed, f"{name}_by")
            )[name]
            image[name] = when(isnull(f"{name}_by"), image[name]).otherwise(new_value)
        source_pos = col("source")
        num_updated_fields = sum(
            equal_null(f"{name}_by", "id").cast("int") for name in TRACKED_COLUMNS
        )
        return joined.withColumn("root", root).select(
            "id",
            *(value.alias(name) for name, value in image.items()),
            when(source_pos > self.last_id, source_pos)
            .otherwise(col("old_id"))
            .alias("source_id"),
            num_updated_fields.alias("redrawn_fields"),
        )

    def _follow_chains(self, update_ids: DataFrame, num_existing: int) -> DataFrame:
        """Resolve each update's ``source``, chain root (``place``) and last update to each field.

        Few sources are updates, so only a fraction of the chains remain after each iteration.
        """
        pos = col("place")
        rng = SeededRandom(self.seed, "place")
        first_pos = self.last_id - num_existing + 1
        source_pos = first_pos + rng.below("source", pos - first_pos)
        lineage_cols = {
            f"{name}_by": coalesce(f"{name}_by", when(is_updated, pos))
            for name, is_updated in synthetic.choose_fields_to_update(rng).items()
        }
        lineage_cols["source"] = coalesce("source", source_pos)
        null_cols = dict.fromkeys(lineage_cols, lit(None).cast("bigint"))
        unresolved = update_ids.withColumns({"place": col("id"), **null_cols})
        resolved = []
        has_parent = self._is_update(pos)
        while True:
            chains = unresolved.withColumns({**lineage_cols, "place": source_pos})
            chains, metrics = materialize_with_metrics(
                chains, left=count_if(has_parent)
            )
            resolved.append(chains.filter(~has_parent))
            if not metrics["left"]:
                return reduce(DataFrame.union, resolved)
            unresolved = chains.filter(has_parent)
