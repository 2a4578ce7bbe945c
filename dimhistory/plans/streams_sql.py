"""DuckDB SQL that computes the expected results of the queries in ``streams``."""

from dimhistory.plans.common_sql import (
    MIN_WATERMARK,
    LAST_STATE,
    RECENCY_RANK,
    PAYLOAD_COLUMNS,
    TRACKED_COLUMNS,
    DEDUPLICATED_LOG,
    HAS_VALID_KEY_AND_SEQUENCE,
    chained,
    polling_ctes,
)
from dimhistory.plans.facts_sql import ACTIONS_WITH_VERSIONS

SCD2_STREAM = f"{polling_ctes()} {LAST_STATE}"

STREAM_CURRENT_USERS = f"""
SELECT {PAYLOAD_COLUMNS}, id AS log_id, count(*) OVER (PARTITION BY user_id) AS rows_seen
FROM user_log WHERE {HAS_VALID_KEY_AND_SEQUENCE} QUALIFY {RECENCY_RANK} = 1
"""

STREAM_DROP_RETRIES = f"SELECT DISTINCT {PAYLOAD_COLUMNS} FROM user_log"

STREAM_LOG_VOLUME = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS log_rows,
       count(*) - count(user_id) AS keyless_rows,
       count(*) FILTER (arrived_at > ts_db + INTERVAL 40 SECOND) AS slow_rows,
       max(arrived_at) AS last_arrival
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts_db) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM user_log WHERE ts_db > {MIN_WATERMARK}
)
GROUP BY window_start
"""

STREAM_CHANGE_FEED = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY ts_db, id) AS newness FROM user_log WHERE {HAS_VALID_KEY_AND_SEQUENCE}
),
accepted AS (
    SELECT * FROM ranked
    QUALIFY newness = max(newness) OVER (PARTITION BY user_id ORDER BY arrived_at, id)
)
SELECT id AS log_id, user_id, ts_db,
       CASE WHEN lag(id) OVER in_turn IS NULL THEN 'insert' ELSE 'update' END AS change,
       first_name, last_name, email, lag(first_name) OVER in_turn AS old_first_name,
       lag(last_name) OVER in_turn AS old_last_name, lag(email) OVER in_turn AS old_email
FROM accepted WINDOW in_turn AS (PARTITION BY user_id ORDER BY newness)
QUALIFY {TRACKED_COLUMNS} IS DISTINCT FROM lag({TRACKED_COLUMNS}) OVER in_turn
"""

STREAM_FULL_HISTORY = f"""
SELECT id AS log_id, {PAYLOAD_COLUMNS}, actual_from, actual_to, is_actual FROM {chained(DEDUPLICATED_LOG)}
"""

STREAM_CHANGE_BURSTS = f"""
WITH gaps AS (
    SELECT *, ts_db >= lag(ts_db) OVER in_time + INTERVAL 120 SECOND AS after_gap
    FROM user_log WHERE {HAS_VALID_KEY_AND_SEQUENCE} WINDOW in_time AS (PARTITION BY user_id ORDER BY ts_db, id)
),
runs AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY ts_db, id) AS run
    FROM gaps
)
SELECT user_id, min(ts_db) AS first_ts, max(ts_db) AS last_ts, count(*) AS log_rows,
       count(DISTINCT email) AS emails
FROM runs GROUP BY user_id, run HAVING count(*) >= 3
"""

STREAM_ACTION_ENRICHMENT = f"""
SELECT w.id AS version_id, count(*) AS actions,
       coalesce(sum(a.amount_cents), 0)::BIGINT AS amount_cents,
       min(a.occurred_at) AS first_at, max(a.occurred_at) AS last_at
FROM {ACTIONS_WITH_VERSIONS} GROUP BY w.id
"""

STREAM_ACTIONS_AFTER_CHANGE = """
SELECT a.*, l.id AS log_id, l.ts_db, l.email
FROM user_actions a
JOIN user_log l ON l.user_id = a.user_id
               AND l.ts_db BETWEEN a.occurred_at - INTERVAL 600 SECOND AND a.occurred_at
WHERE a.kind IN ('payment', 'refund', 'password_reset')
QUALIFY row_number() OVER (PARTITION BY a.action_id ORDER BY l.ts_db DESC, l.id DESC) = 1
"""
