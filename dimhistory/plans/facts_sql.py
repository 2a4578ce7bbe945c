"""DuckDB SQL for the expected results of the queries in ``facts``."""

from dimhistory.plans.common_sql import (
    CURRENT_USERS,
    tracked_columns_differ,
    domain,
    mark,
    staged,
    version_as_of_sql,
)

_DISTINCT_ACTIONS = "(SELECT DISTINCT * FROM user_actions)"

# Each action (``a``) left-joined to the version valid at event time (``w``).
ACTIONS_WITH_VERSIONS = f"{_DISTINCT_ACTIONS} a LEFT JOIN {version_as_of_sql('a.user_id', 'a.occurred_at')} w ON TRUE"

ACTION_VERSION_LOOKUP = f"""
SELECT a.*, w.id AS version_id, w.first_name, w.last_name, w.email,
       CASE WHEN a.user_id IS NULL OR a.occurred_at IS NULL THEN 'unusable'
            WHEN NOT EXISTS (FROM user_dim d WHERE d.user_id = a.user_id) THEN 'unknown_user'
            WHEN w.id IS NULL THEN 'uncovered'
            ELSE 'matched' END AS status
FROM {ACTIONS_WITH_VERSIONS}
"""

ACTIONS_BY_DOMAIN_THEN_AND_NOW = f"""
SELECT basis, CASE WHEN email IS NULL THEN '(unknown)' ELSE {domain("email")} END AS domain,
       count(*) AS actions, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM (
    SELECT 'then' AS basis, w.email, a.amount_cents FROM {ACTIONS_WITH_VERSIONS}
    UNION ALL
    SELECT 'now', c.email, a.amount_cents
    FROM {_DISTINCT_ACTIONS} a LEFT JOIN {CURRENT_USERS} c ON c.user_id = a.user_id
)
GROUP BY ALL
"""

RESTATE_ACTIONS_AFTER_LOAD = f"""
WITH coming AS (
    SELECT * FROM {staged()} s
    WHERE NOT EXISTS (FROM user_dim d WHERE d.user_id = s.user_id)
       OR EXISTS (
           FROM user_dim d WHERE d.user_id = s.user_id AND d.is_actual AND {tracked_columns_differ("d", "s")}
       )
)
SELECT a.action_id, a.user_id, a.occurred_at, w.id AS old_version_id, w.email AS old_email,
       c.ts_db AS new_from, c.email AS new_email
FROM {ACTIONS_WITH_VERSIONS} JOIN coming c ON c.user_id = a.user_id AND a.occurred_at >= c.ts_db
"""

INFER_MISSING_USERS = f"""
SELECT *,
       CASE WHEN EXISTS (FROM user_log l WHERE l.user_id = a.user_id AND l.ts_db > {mark()})
                THEN 'pending'
            WHEN EXISTS (FROM user_log l WHERE l.user_id = a.user_id) THEN 'missed'
            ELSE 'unknown' END AS outlook
FROM (
    SELECT user_id, count(*) AS actions, min(occurred_at) AS first_seen,
           max(occurred_at) AS last_seen
    FROM {_DISTINCT_ACTIONS} WHERE user_id IS NOT NULL GROUP BY user_id
) a
WHERE NOT EXISTS (FROM user_dim d WHERE d.user_id = a.user_id)
"""

TEMPORAL_JOIN_HISTORIES = """
WITH single AS (
    SELECT * FROM user_actions
    WHERE user_id IS NOT NULL AND kind IS NOT NULL AND occurred_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, occurred_at ORDER BY action_id DESC) = 1
),
starts AS (
    SELECT * FROM single
    QUALIFY kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY user_id ORDER BY occurred_at)
),
spells AS (
    SELECT *, lead(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at) AS ends FROM starts
)
SELECT d.user_id, d.id AS version_id, d.email, s.kind,
       greatest(d.actual_from, s.occurred_at) AS valid_from, least(d.actual_to, s.ends) AS valid_to
FROM user_dim d JOIN spells s ON s.user_id = d.user_id
WHERE d.actual_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)
"""
