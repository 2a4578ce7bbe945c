"""DuckDB SQL for the expected results of the queries in ``reports``."""

from dimhistory.plans.common_sql import (
    HAS_DURATION,
    TRACKED_COLUMNS,
    tracked_columns_differ,
    domain,
)

_NUMBERED_VERSIONS_CTE = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY actual_from, id) AS place
    FROM user_dim WHERE user_id IS NOT NULL AND actual_from IS NOT NULL
)
"""
_PREVIOUS_VERSION_JOIN = (
    "numbered v JOIN numbered e ON e.user_id = v.user_id AND e.place = v.place - 1"
)
_FIELDS = ("first_name", "last_name", "email")


def _users_as_of_sql(day: str) -> str:
    return f"""(
        SELECT TIMESTAMP '{day}' AS as_of, user_id, id AS version_id, first_name, last_name,
               birthday, email
        FROM user_dim
        WHERE user_id IS NOT NULL AND actual_from <= as_of
          AND (actual_to IS NULL OR actual_to > as_of)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY actual_from DESC, id DESC) = 1
    )"""


USERS_AS_OF = " UNION ALL ".join(
    map(_users_as_of_sql, ("2026-04-01", "2026-05-01", "2026-05-15"))
)

DIMENSION_DIFF = f"""
SELECT coalesce(o.user_id, n.user_id) AS user_id,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.version_id AS old_id, n.version_id AS new_id,
       o.first_name AS old_first_name, n.first_name AS new_first_name,
       o.last_name AS old_last_name, n.last_name AS new_last_name,
       o.email AS old_email, n.email AS new_email
FROM {_users_as_of_sql("2026-05-01")} o FULL JOIN {_users_as_of_sql("2026-05-15")} n ON n.user_id = o.user_id
WHERE o.user_id IS NULL OR n.user_id IS NULL OR {tracked_columns_differ("o", "n")}
"""

_PREVIOUS_VALUES = ", ".join(f"""(
        SELECT arg_max(e.{column}, e.place) FROM numbered e
        WHERE e.user_id = c.user_id AND e.place < c.place AND e.{column} <> c.{column}
    ) AS previous_{column}""" for column in _FIELDS)

CURRENT_WITH_PREVIOUS_VALUES = f"""
WITH {_NUMBERED_VERSIONS_CTE},
currents AS (
    SELECT * FROM numbered WHERE is_actual QUALIFY place = max(place) OVER (PARTITION BY user_id)
)
SELECT user_id, id AS version_id, place AS version_no, first_name, last_name, email, actual_from,
       {_PREVIOUS_VALUES},
       (SELECT email FROM numbered e WHERE e.user_id = c.user_id AND e.place = 1) AS original_email
FROM currents c
"""

FIELD_CHANGE_FEED = f"WITH {_NUMBERED_VERSIONS_CTE}" + " UNION ALL ".join(f"""
    SELECT v.id AS version_id, '{column}' AS field, v.user_id, e.id AS previous_id,
           v.actual_from AS changed_at, e.{column} AS old_value, v.{column} AS new_value,
           lower(trim(e.{column}, ' ')) = lower(trim(v.{column}, ' ')) AS cosmetic
    FROM {_PREVIOUS_VERSION_JOIN} WHERE e.{column} <> v.{column}
    """ for column in _FIELDS)

VALUE_REVERSIONS = f"""
WITH {_NUMBERED_VERSIONS_CTE}
SELECT v.id, v.user_id, v.actual_from, arg_max(e.id, e.place) AS earlier_id,
       min(v.place - e.place) - 1 AS versions_between
FROM numbered v JOIN numbered e USING (user_id, first_name, last_name, email)
WHERE e.place < v.place
GROUP BY ALL HAVING versions_between > 0
"""

EMAIL_DOMAIN_MOVES = f"""
WITH {_NUMBERED_VERSIONS_CTE},
steps AS (
    SELECT v.user_id, {domain("e.email")} AS from_domain, {domain("v.email")} AS to_domain
    FROM {_PREVIOUS_VERSION_JOIN}
)
SELECT from_domain, to_domain, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_domain) AS share
FROM steps WHERE from_domain <> to_domain GROUP BY from_domain, to_domain
"""

DAILY_DIMENSION_MOVEMENT = f"""
WITH versions AS (
    SELECT user_id, actual_from::DATE AS starts, actual_to::DATE AS ends
    FROM user_dim WHERE {HAS_DURATION}
),
debuts AS (SELECT min(starts) AS debut FROM versions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT day,
       (SELECT count(*) FROM versions WHERE starts = day) AS opened,
       (SELECT count(*) FROM versions WHERE ends = day) AS closed,
       (SELECT count(*) FROM debuts WHERE debut = day) AS new_users,
       (SELECT count(*) FROM versions WHERE starts <= day AND (ends IS NULL OR ends > day))
           AS open_versions
FROM (SELECT starts AS day FROM versions UNION SELECT ends FROM versions) WHERE day IS NOT NULL
"""

VERSION_LIFETIME_STATS = f"""
WITH weeks AS (
    SELECT date_trunc('week', actual_from)::DATE AS week, count(*) - count(micros) AS still_open,
           count(micros) AS closed, sum(micros) AS total,
           list(micros ORDER BY micros NULLS LAST) AS lifetimes
    FROM (SELECT *, epoch_us(actual_to) - epoch_us(actual_from) AS micros FROM user_dim)
    WHERE {HAS_DURATION} GROUP BY week
)
SELECT week, still_open, closed, total / 1e6 / closed AS mean_seconds,
       lifetimes[ceil(closed / 2)::BIGINT] / 1e6 AS median_seconds,
       lifetimes[ceil(9 * closed / 10)::BIGINT] / 1e6 AS p90_seconds
FROM weeks
"""

MOST_CHANGED_USERS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id) AS position, user_id,
       count(*) AS versions, count(DISTINCT {TRACKED_COLUMNS}) AS distinct_images,
       min(actual_from) AS first_from, max(actual_from) AS last_from,
       count(*) / (SELECT count(*) FROM user_dim) AS share
FROM user_dim WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY position <= 100
"""
