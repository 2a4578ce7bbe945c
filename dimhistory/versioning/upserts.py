"""Upserts for an SCD Type 1 table, which keeps only the latest row per key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from dimhistory.functions.logic import filled, is_true
from dimhistory.spec import MIN_WATERMARK, DimensionSpec
from dimhistory.versioning.staging import stage_batch


def plan_upserts(log: DataFrame, target: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return each key's latest log row if the key is missing or out of date in ``target``.

    The added ``outcome`` column is ``inserted`` or ``updated``. Sequences are compared per key, not
    against a global watermark, so a late-arriving row is not lost if its key has no newer update.
    """
    key = list(spec.key)
    candidates = stage_batch(log.filter(filled(*key)), MIN_WATERMARK, spec)
    existing = target.select(*key, struct(spec.sequence).alias("_held"))
    is_stale = is_true(col(f"_held.{spec.sequence}") >= col(spec.sequence))
    outcome = when(isnull("_held"), "inserted").otherwise("updated")
    return (
        candidates.join(existing, key, "left")
        .filter(~is_stale)
        .select(*target.columns, outcome.alias("outcome"))
    )
