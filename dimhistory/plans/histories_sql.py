"""DuckDB SQL for the expected results of the queries in ``histories``."""

from dimhistory.plans.common_sql import (
    CURRENT_USERS,
    HAS_DURATION,
    RECENCY_RANK,
    OPEN_VALIDITY_COLUMNS,
    PAYLOAD_COLUMNS,
    TRACKED_COLUMNS,
    DEDUPLICATED_LOG,
    HAS_VALID_KEY_AND_SEQUENCE,
    chained,
    tracked_columns_differ,
    mark,
)

SCD2_FULL_HISTORY = f"""
SELECT row_number() OVER (ORDER BY user_id, ts_db) AS id, {PAYLOAD_COLUMNS},
       actual_from, actual_to, is_actual
FROM {chained(DEDUPLICATED_LOG)}
"""

# The dimension after closing the versions in ``closes`` and inserting the rows in ``versions``.
_APPLY_CHANGES = f"""
SELECT d.* REPLACE (
    coalesce(c.closed_at, d.actual_to) AS actual_to, d.is_actual AND c.id IS NULL AS is_actual
)
FROM user_dim d LEFT JOIN closes c ON c.id = d.id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM user_dim) + row_number() OVER (ORDER BY user_id, ts_db),
       {PAYLOAD_COLUMNS}, actual_from, actual_to, is_actual
FROM versions
"""

SCD2_MERGE_ALL_CHANGES = f"""
WITH points AS (
    SELECT {PAYLOAD_COLUMNS} FROM {DEDUPLICATED_LOG} WHERE ts_db > {mark()}
    UNION ALL
    SELECT * REPLACE ({mark()} AS ts_db) FROM (SELECT {PAYLOAD_COLUMNS} FROM {CURRENT_USERS})
),
versions AS (SELECT * FROM {chained("points")} WHERE ts_db > {mark()}),
closes AS (
    SELECT d.id, min(v.ts_db) AS closed_at
    FROM user_dim d JOIN versions v USING (user_id) WHERE d.is_actual GROUP BY d.id
)
{_APPLY_CHANGES}
"""

SCD2_EXTRACT_MERGE = f"""
WITH dumped AS (
    SELECT *, TIMESTAMP '2026-05-25' AS ts_db FROM user_extract WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY updated_at DESC NULLS LAST, email DESC, first_name DESC, last_name DESC,
                 birthday DESC NULLS LAST, created_at DESC NULLS LAST
    ) = 1
),
closes AS (
    SELECT id, TIMESTAMP '2026-05-25' AS closed_at FROM user_dim d
    WHERE is_actual AND user_id IS NOT NULL
      AND NOT EXISTS (FROM dumped e WHERE e.user_id = d.user_id AND NOT {tracked_columns_differ("d", "e")})
),
versions AS (
    SELECT *, {OPEN_VALIDITY_COLUMNS} FROM dumped e
    WHERE NOT EXISTS (
        FROM user_dim d
        WHERE d.user_id = e.user_id AND d.is_actual AND d.id NOT IN (SELECT id FROM closes)
    )
)
{_APPLY_CHANGES}
"""

SCD2_SPLICE_LATE_ROWS = f"""
WITH points AS (
    SELECT user_id, id AS version_id, NULL::BIGINT AS log_id, first_name, last_name, email,
           actual_from
    FROM user_dim WHERE user_id IS NOT NULL AND actual_from IS NOT NULL
    UNION ALL
    SELECT user_id, NULL, id, first_name, last_name, email, ts_db
    FROM user_log WHERE {HAS_VALID_KEY_AND_SEQUENCE} AND ts_db <= {mark()}
),
winners AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (
        PARTITION BY user_id, actual_from ORDER BY version_id DESC NULLS LAST, log_id DESC
    ) = 1
),
remaining AS (
    SELECT * FROM winners WINDOW in_time AS (PARTITION BY user_id ORDER BY actual_from)
    QUALIFY version_id IS NOT NULL OR {TRACKED_COLUMNS} IS DISTINCT FROM lag({TRACKED_COLUMNS}) OVER in_time
)
SELECT *, lead(actual_from) OVER in_time AS actual_to,
       lead(actual_from) OVER in_time IS NULL AS is_actual
FROM remaining WINDOW in_time AS (PARTITION BY user_id ORDER BY actual_from)
"""

SCD2_OVERWRITE_CARRIED = f"""
WITH offered AS (
    SELECT * FROM user_log WHERE {HAS_VALID_KEY_AND_SEQUENCE} AND birthday IS NOT NULL QUALIFY {RECENCY_RANK} = 1
),
applying AS (
    SELECT * FROM offered o
    WHERE NOT EXISTS (FROM user_dim d WHERE d.user_id = o.user_id AND d.ts_db > o.ts_db)
)
SELECT d.* REPLACE (coalesce(a.birthday, d.birthday) AS birthday),
       a.birthday IS NOT NULL AND a.birthday IS DISTINCT FROM d.birthday AS corrected
FROM user_dim d LEFT JOIN applying a ON a.user_id = d.user_id
"""

CURRENT_USERS_UPSERT = f"""
WITH target AS {CURRENT_USERS},
candidates AS (SELECT * FROM user_log WHERE {HAS_VALID_KEY_AND_SEQUENCE} QUALIFY {RECENCY_RANK} = 1),
written AS (
    SELECT c.*, CASE WHEN t.id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM candidates c LEFT JOIN target t ON t.user_id = c.user_id
    WHERE t.ts_db IS NULL OR t.ts_db < c.ts_db
)
SELECT {PAYLOAD_COLUMNS}, outcome FROM written
UNION ALL
SELECT {PAYLOAD_COLUMNS}, 'kept' FROM target WHERE user_id NOT IN (SELECT user_id FROM written)
"""

SCD2_RETRACK_EMAIL = f"""
WITH versions AS (SELECT * FROM user_dim WHERE user_id IS NOT NULL AND {HAS_DURATION}),
starts AS (
    SELECT DISTINCT user_id, email, actual_from AS valid_from FROM versions v
    WHERE NOT EXISTS (
        FROM versions e
        WHERE e.user_id = v.user_id AND e.email = v.email AND e.actual_from < v.actual_from
          AND (e.actual_to IS NULL OR e.actual_to >= v.actual_from)
    )
)
SELECT v.user_id, v.email, s.valid_from,
       CASE WHEN count(actual_to) = count(*) THEN max(actual_to) END AS valid_to,
       count(*) AS versions
FROM versions v
ASOF JOIN starts s ON s.user_id = v.user_id AND s.email = v.email AND v.actual_from >= s.valid_from
GROUP BY ALL
"""

BITEMPORAL_HISTORY = f"""
WITH usable AS (SELECT * FROM user_log WHERE {HAS_VALID_KEY_AND_SEQUENCE}),
-- The rows that come after each row in time, without those that can never be next to it.
horizons AS (
    SELECT *, min(arrived_at) OVER (PARTITION BY user_id, ts_db) AS stamp_known FROM usable
),
next_stamps AS (
    SELECT user_id, ts_db, lead(stamp_known) OVER (PARTITION BY user_id ORDER BY ts_db) AS settled
    FROM (SELECT DISTINCT user_id, ts_db, stamp_known FROM horizons)
),
news AS (
    SELECT id, arrived_at AS known_from, NULL::TIMESTAMP AS bound FROM usable
    UNION ALL
    SELECT r.id, greatest(r.arrived_at, later.arrived_at), later.ts_db
    FROM usable r
    JOIN next_stamps n USING (user_id, ts_db)
    JOIN usable later ON later.user_id = r.user_id AND later.ts_db > r.ts_db
                     AND later.arrived_at <= n.settled
    UNION ALL
    SELECT r.id, greatest(r.arrived_at, rival.arrived_at), r.ts_db
    FROM usable r JOIN usable rival USING (user_id, ts_db) WHERE rival.id > r.id
),
beliefs AS (
    SELECT id, valid_to, min(known_from) AS known_from
    FROM (SELECT *, min(bound) OVER (PARTITION BY id ORDER BY known_from) AS valid_to FROM news)
    GROUP BY ALL
)
SELECT id AS log_id, user_id, first_name, last_name, email, ts_db AS valid_from, valid_to,
       known_from, lead(known_from) OVER (PARTITION BY id ORDER BY known_from) AS known_to
FROM beliefs JOIN usable USING (id)
QUALIFY valid_to IS DISTINCT FROM ts_db
"""
