"""DuckDB SQL for the expected results of the queries in ``loads``."""

from dimhistory.plans.common_sql import (
    MIN_WATERMARK,
    INGESTED_ROWS,
    LAST_STATE,
    RECENCY_RANK,
    OPEN_VALIDITY_COLUMNS,
    PAYLOAD_COLUMNS,
    loaded,
    polling_ctes,
)

SCD2_INITIAL_LOAD = f"""
SELECT row_number() OVER (ORDER BY user_id NULLS LAST) AS id, {PAYLOAD_COLUMNS}, {OPEN_VALIDITY_COLUMNS}
FROM (SELECT * FROM user_log WHERE ts_db > {MIN_WATERMARK} QUALIFY {RECENCY_RANK} = 1)
"""

SCD2_INCREMENTAL_LOAD = f"SELECT * FROM {loaded()}"

SCD2_DATABASE_CYCLE = SCD2_INCREMENTAL_LOAD

SCD2_POLL_LOOP = f"{polling_ctes()} {LAST_STATE}"

SCD2_RUN_REPORT = f"""
{polling_ctes()},
totals AS (
    SELECT turn, coalesce(max(ts_db), {MIN_WATERMARK}) AS mark, count(id) AS versions,
           count(*) FILTER (is_actual) AS currents
    FROM states GROUP BY turn
),
counted AS (
    SELECT p.poll_id, earlier.mark, earlier.versions AS rows_before,
           later.versions AS dimension_rows, later.currents - earlier.currents AS new_rows,
           (SELECT count(DISTINCT [user_id]) FROM user_log
            WHERE arrived_at <= p.polled_at AND ts_db > earlier.mark) AS staged_rows
    FROM schedule p
    JOIN totals earlier ON earlier.turn = p.turn - 1
    JOIN totals later ON later.turn = p.turn
)
SELECT poll_id, mark,
       CASE WHEN staged_rows = 0 THEN 'skip' WHEN rows_before = 0 THEN 'full'
            ELSE 'incremental' END AS mode,
       staged_rows, new_rows, dimension_rows - rows_before - new_rows AS changed_rows,
       staged_rows - (dimension_rows - rows_before) AS unchanged_rows, dimension_rows
FROM counted
"""

INGEST_TO_DIMENSION = f"""
WITH appended AS (SELECT * FROM user_log UNION ALL SELECT * FROM {INGESTED_ROWS})
SELECT * FROM {loaded("appended")}
"""


def _load_at_cutoffs_sql(
    log: str,
    key: str,
    sequence: str,
    ties: str,
    tracked: str,
    columns: str,
    cutoffs: list[str],
) -> str:
    """Build the SQL for a dimension loaded in batches split at ``cutoffs``.

    The cutoffs apply to the sequence column itself, so no rows arrive late and window functions
    can express the result.
    """
    batch_index = " + ".join(
        f"({sequence} >= TIMESTAMP '{cutoff}')::INT" for cutoff in cutoffs
    )
    latest_first = ", ".join(
        f"{column} DESC NULLS LAST" for column in [sequence, *ties.split(", ")]
    )
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key.split(", "))
    key_window = f"OVER (PARTITION BY {key} ORDER BY {sequence})"
    return f"""
    WITH staged AS (
        SELECT * FROM {log} WHERE {sequence} > {MIN_WATERMARK}
        QUALIFY row_number() OVER (PARTITION BY {key}, {batch_index} ORDER BY {latest_first}) = 1
    ),
    versions AS (
        SELECT * FROM staged
        QUALIFY {has_null_key} OR [{tracked}] IS DISTINCT FROM lag([{tracked}]) {key_window}
    )
    SELECT *, actual_to IS NULL AS is_actual
    FROM (
        SELECT {columns}, {sequence} AS actual_from,
               CASE WHEN NOT ({has_null_key}) THEN lead({sequence}) {key_window} END AS actual_to
        FROM versions
    )
    """


SCD2_COMPOSITE_KEY_LOAD = _load_at_cutoffs_sql(
    log="lineitem",
    key="l_partkey, l_suppkey",
    sequence="l_shipdate",
    ties="l_orderkey, l_linenumber, l_discount, l_tax",
    tracked="l_discount, l_tax",
    columns="l_partkey, l_suppkey, l_discount, l_tax",
    cutoffs=["1999-01-01"],
)

SCD2_EVENT_STATE_HISTORY = _load_at_cutoffs_sql(
    log="events",
    key="user_id",
    sequence="ts",
    ties="event_id, event_type",
    tracked="event_type",
    columns="user_id, event_type, event_id",
    cutoffs=["2024-01-08", "2024-01-15", "2024-01-22"],
)
