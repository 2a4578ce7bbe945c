"""Maintain a dimension from a full source extract instead of a change log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from dimhistory.functions.logic import differs_from, filled
from dimhistory.functions.times import instant
from dimhistory.operators.keyed import latest_per_key, lookup_join
from dimhistory.spec import DimensionSpec
from dimhistory.versioning import merge


def plan_extract_merge(
    extract: DataFrame,
    dimension: DataFrame,
    spec: DimensionSpec,
    extracted_at: datetime,
    order_by: Sequence[str],
    last_id: int,
) -> DataFrame:
    """Build the change set that syncs current versions with a full extract as of ``extracted_at``.

    Unlike a log, a full extract reveals deletes: missing keys are closed, and closed keys that
    reappear get a new version. Duplicate keys resolve to the greatest row by ``order_by``.
    """
    key = list(spec.key)
    values = struct(*spec.tracked).alias("_dumped")
    snapshot = latest_per_key(extract.filter(filled(*key)), key, order_by)
    current = dimension.filter(col("is_actual") & filled(*key))

    outdated = lookup_join(current, snapshot.select(*key, values), key).filter(
        isnull("_dumped") | differs_from("_dumped", spec.tracked)
    )
    closed = merge.close_versions(outdated.drop("_dumped"), instant(extracted_at))

    existing = current.select(*key, values).distinct()
    new_or_changed = snapshot.select("*", values).join(
        existing, [*key, "_dumped"], "left_anti"
    )
    timestamped = new_or_changed.withColumn(spec.sequence, instant(extracted_at))
    images = timestamped.select(*spec.payload_in(dimension.columns))
    versions = merge.open_versions(images, spec)
    return merge.change_set(closed, merge.build_insert_changes(versions, spec, last_id))
