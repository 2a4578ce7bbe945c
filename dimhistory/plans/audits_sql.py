"""DuckDB reference SQL defining the expected results of the queries in ``audits``."""

from dimhistory.plans.common_sql import (
    CURRENT_USERS,
    MIN_WATERMARK,
    RECENCY_RANK,
    TRACKED_COLUMNS,
    DEDUPLICATED_LOG,
    HAS_VALID_KEY_AND_SEQUENCE,
    chained,
    tracked_columns_differ,
    mark,
    polling_ctes,
    staged,
)

_KEYS = {
    "user_inbox": "lower(id)",
    "user_extract": "lower(user_id)",
    "user_log": "id",
    "user_dim": "id",
}
_RULES = {
    "first_name_null": "count(*) - count(first_name)",
    "last_name_null": "count(*) - count(last_name)",
    "email_null": "count(*) - count(email)",
    "key_null": "count(*) - count(key)",
    "key_repeated": "count(key) - count(DISTINCT key)",
}

CHECK_CONSTRAINTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, {violations} AS violations,
           count(*) AS checked_rows, {violations} = 0 AS passed
    FROM (SELECT *, {key} AS key FROM {table})
    """ for table, key in _KEYS.items() for rule, violations in _RULES.items())

LOAD_BACKLOG_STATUS = f"""
SELECT {mark()} AS mark,
       (SELECT count(*) FROM user_dim) AS dimension_rows,
       (SELECT count(*) FROM user_dim WHERE is_actual) AS current_rows,
       (SELECT count(*) FROM user_log) AS log_rows,
       count(*) AS pending_rows,
       (SELECT count(*) FROM {staged()}) AS staged_rows,
       min(ts_db) AS oldest_pending, max(ts_db) AS newest_pending,
       (SELECT count(*) FROM user_log WHERE ts_db IS NULL) AS unstamped_rows,
       CASE WHEN count(*) = 0 THEN 'skip' WHEN NOT EXISTS (FROM user_dim) THEN 'full'
            ELSE 'incremental' END AS next_mode
FROM user_log WHERE ts_db > {mark()}
"""

DIMENSION_INTEGRITY_AUDIT = f"""
WITH counted AS (
    SELECT *, count(*) FILTER (is_actual) OVER per_user AS currents,
           max(id) OVER per_user AS last_id
    FROM user_dim WHERE user_id IS NOT NULL WINDOW per_user AS (PARTITION BY user_id)
),
neighbours AS (
    SELECT *, lag(actual_to) OVER in_time AS earlier_to, lag({TRACKED_COLUMNS}) OVER in_time AS earlier
    FROM user_dim WHERE user_id IS NOT NULL AND actual_from IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY actual_from, id)
    QUALIFY row_number() OVER in_time > 1
)
SELECT id, user_id, 'flag' AS rule FROM user_dim
WHERE is_actual IS NULL OR is_actual <> (actual_to IS NULL)
UNION ALL SELECT id, user_id, 'start' FROM user_dim
WHERE actual_from IS NULL OR ts_db IS NULL OR actual_from <> ts_db
UNION ALL SELECT id, user_id, 'empty_interval' FROM user_dim WHERE actual_to <= actual_from
UNION ALL SELECT id, user_id, 'null_user' FROM user_dim WHERE user_id IS NULL
UNION ALL SELECT id, user_id, 'many_current' FROM counted WHERE is_actual AND currents > 1
UNION ALL SELECT id, user_id, 'no_current' FROM counted WHERE currents = 0 AND id = last_id
UNION ALL SELECT id, user_id, 'gap' FROM neighbours WHERE earlier_to < actual_from
UNION ALL SELECT id, user_id, 'overlap' FROM neighbours
WHERE earlier_to IS NULL OR earlier_to > actual_from
UNION ALL SELECT id, user_id, 'no_change' FROM neighbours WHERE earlier = {TRACKED_COLUMNS}
"""

DIMENSION_LOG_RECONCILE = f"""
WITH expected AS (
    SELECT * FROM user_log WHERE {HAS_VALID_KEY_AND_SEQUENCE} AND ts_db <= {mark()} QUALIFY {RECENCY_RANK} = 1
)
SELECT coalesce(e.user_id, s.user_id) AS user_id, e.id AS log_id, s.id AS version_id,
       CASE WHEN e.id IS NULL THEN 'not_in_log'
            WHEN s.id IS NULL THEN 'not_current'
            WHEN s.ts_db > e.ts_db THEN 'dimension_newer'
            WHEN {tracked_columns_differ("e", "s")} THEN 'stale'
            WHEN e.birthday IS DISTINCT FROM s.birthday THEN 'birthday_drift'
            ELSE 'match' END AS status
FROM expected e FULL JOIN {CURRENT_USERS} s ON s.user_id = e.user_id
"""

LOG_ROW_FATES = f"""
{polling_ctes()},
cycles AS (
    SELECT p.*, (SELECT coalesce(max(ts_db), {MIN_WATERMARK}) FROM states WHERE turn = p.turn - 1) AS mark
    FROM schedule p
),
staged_rows AS (
    SELECT c.turn, l.id
    FROM cycles c JOIN user_log l ON l.arrived_at <= c.polled_at AND l.ts_db > c.mark
    QUALIFY row_number() OVER (PARTITION BY c.turn, l.user_id ORDER BY l.ts_db DESC, l.id DESC) = 1
),
seen AS (
    SELECT *, (SELECT min(turn) FROM schedule WHERE polled_at >= arrived_at) AS turn FROM user_log
)
SELECT l.id, c.poll_id,
       CASE WHEN c.turn IS NULL THEN 'unseen'
            WHEN l.ts_db IS NULL OR l.ts_db <= {MIN_WATERMARK} THEN 'unusable'
            WHEN l.ts_db <= c.mark THEN 'late'
            WHEN s.id IS NULL THEN 'superseded'
            WHEN v.id IS NOT NULL THEN 'loaded'
            ELSE 'unchanged' END AS fate
FROM seen l
LEFT JOIN cycles c ON c.turn = l.turn
LEFT JOIN staged_rows s ON s.turn = l.turn AND s.id = l.id
LEFT JOIN states v ON v.turn = l.turn AND v.ts_db = l.ts_db
                  AND v.user_id IS NOT DISTINCT FROM l.user_id
"""

LATE_ROWS_REPORT = f"""
WITH fronts AS (
    SELECT *, epoch_us(max(ts_db) OVER earlier) - epoch_us(ts_db) AS behind,
           max(ts_db) OVER earlier_of_user AS own_front
    FROM user_log WHERE ts_db > {MIN_WATERMARK}
    WINDOW earlier AS (
        ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), earlier_of_user AS (
        PARTITION BY user_id
        ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT arrived_at::DATE AS day, count(*) AS log_rows,
       count(*) FILTER (behind >= 0) AS behind_global,
       count(*) FILTER (behind > 3600000000) AS behind_over_hour,
       count(user_id) FILTER (ts_db <= own_front) AS behind_own_user,
       max(behind) FILTER (behind >= 0) AS max_behind_micros
FROM fronts GROUP BY ALL
"""


def _poll_loss_sql(seconds: int) -> str:
    time_bucket = (
        f"time_bucket(INTERVAL {seconds} SECOND, ts_db, TIMESTAMP '1970-01-01')"
    )
    latest_rows = f"""(
        SELECT * FROM {DEDUPLICATED_LOG} QUALIFY ts_db = max(ts_db) OVER (PARTITION BY user_id, {time_bucket})
    )"""
    return f"""
    SELECT {seconds}::BIGINT AS interval_seconds, (SELECT count(*) FROM {latest_rows}) AS staged_rows,
           count(*) AS versions,
           (SELECT count(*) FROM {chained(DEDUPLICATED_LOG)}) - count(*) AS lost_versions
    FROM {chained(latest_rows)}
    """


POLL_INTERVAL_LOSS = " UNION ALL ".join(map(_poll_loss_sql, (40, 120, 3600, 86_400)))

LOG_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT date_trunc('week', arrived_at)::DATE AS week, '{name}' AS column_name,
           count(*) AS log_rows, count(*) - count({name}) AS "nulls",
           count(*) FILTER ({name} = '') AS empties,
           count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ') AS padded,
           count(*) FILTER (regexp_matches({name}, '[^[:ascii:]]')) AS non_ascii,
           count(DISTINCT {name}) AS distinct_values, max(length({name})) AS max_length
    FROM user_log GROUP BY week
    """ for name in ("user_id", "first_name", "last_name", "email"))

LOG_TIE_CONFLICTS = f"""
SELECT user_id, ts_db, count(*) AS tied_rows, count(DISTINCT {TRACKED_COLUMNS}) AS variants,
       max(id) AS winner_id,
       CASE WHEN count(DISTINCT {TRACKED_COLUMNS}) > 1 THEN 'conflict'
            WHEN count(DISTINCT (birthday, created_at, updated_at)) > 1 THEN 'carried_only'
            ELSE 'retry' END AS kind
FROM user_log WHERE user_id IS NOT NULL AND ts_db IS NOT NULL
GROUP BY user_id, ts_db HAVING count(*) > 1
"""
