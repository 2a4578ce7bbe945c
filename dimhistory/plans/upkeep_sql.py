"""DuckDB SQL that computes the expected results of the queries in ``upkeep``."""

from dimhistory.plans.common_sql import IMAGE_COLUMNS, RECENCY_RANK, chained, mark

LOG_LAYOUT_BY_DAY = """
SELECT ts_db::DATE AS day, count(*) AS log_rows, count(DISTINCT user_id) AS users,
       min(id) AS min_id, max(id) AS max_id, min(ts_db) AS min_ts, max(ts_db) AS max_ts
FROM user_log GROUP BY ALL
"""

LOG_COMPACTION = f"""
SELECT *, TRUE AS pending FROM user_log WHERE ts_db > {mark()}
UNION ALL
SELECT *, FALSE FROM user_log WHERE ts_db <= {mark()} QUALIFY {RECENCY_RANK} = 1
"""

DIMENSION_ROLLBACK = """
SELECT * REPLACE (
    CASE WHEN NOT reopened THEN actual_to END AS actual_to,
    CASE WHEN reopened THEN TRUE ELSE is_actual END AS is_actual
)
FROM (SELECT *, coalesce(actual_to > TIMESTAMP '2026-05-11', FALSE) AS reopened FROM user_dim)
WHERE ts_db IS NULL OR ts_db <= TIMESTAMP '2026-05-11'
"""

DIMENSION_REPAIR = f"""
WITH started AS (SELECT id, {IMAGE_COLUMNS}, coalesce(ts_db, actual_from) AS ts_db FROM user_dim),
single AS (
    SELECT * FROM started WHERE user_id IS NOT NULL AND ts_db IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY user_id, ts_db)
)
SELECT r.*, (r.ts_db, r.actual_from, r.actual_to, r.is_actual)
            IS DISTINCT FROM (d.ts_db, d.actual_from, d.actual_to, d.is_actual) AS repaired
FROM {chained("single")} r JOIN user_dim d ON d.id = r.id
"""

DIMENSION_ARCHIVE = """
SELECT * EXCLUDE (archived), CASE WHEN archived THEN 'archive' ELSE 'live' END AS store,
       CASE WHEN archived THEN date_trunc('month', actual_to)::DATE END AS archive_month
FROM (
    SELECT *, NOT is_actual AND actual_to < TIMESTAMP '2026-05-01' AND EXISTS (
        FROM user_dim c WHERE c.user_id = d.user_id AND c.is_actual AND c.ts_db > d.ts_db
    ) AS archived
    FROM user_dim d
)
"""

_IS_ERASED = (
    "EXISTS (FROM erasure_requests r WHERE lower(r.user_id) = lower(t.user_id))"
)

ERASE_USERS = f"""
SELECT 'user_log' AS table_name, id, user_id, first_name, last_name, birthday, email, ts_db
FROM user_log t WHERE NOT {_IS_ERASED}
UNION ALL
SELECT 'user_dim', id, user_id, first_name, last_name, birthday, email, ts_db
FROM user_dim t WHERE NOT {_IS_ERASED}
UNION ALL
SELECT 'user_dim', id, user_id, 'erased', 'erased', NULL, 'erased', ts_db
FROM user_dim t WHERE {_IS_ERASED}
"""

DIMENSION_CSV_EXPORT = "SELECT * FROM user_dim"
