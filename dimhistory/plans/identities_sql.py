"""DuckDB SQL for the expected results of the queries in ``identities``."""

from dimhistory.plans.common_sql import (
    CURRENT_USERS,
    HAS_DURATION,
    HAS_VALID_KEY_AND_SEQUENCE,
    chained,
)


def _cluster_ctes(source: str) -> str:
    return f"""
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT user_id, lower(trim(email, ' ')) AS address
        FROM {source} WHERE user_id IS NOT NULL
    ),
    links AS (
        SELECT DISTINCT a.user_id, b.user_id AS other
        FROM holdings a JOIN holdings b USING (address)
        WHERE contains(address, '@') AND NOT ends_with(address, '.invalid')
    ),
    reached AS (
        SELECT user_id, user_id AS other FROM holdings
        UNION
        SELECT r.user_id, l.other FROM reached r JOIN links l ON l.user_id = r.other
    ),
    clusters AS (
        SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size
        FROM reached GROUP BY user_id
    )
    """


_ALL_IMAGES = "(SELECT user_id, email FROM user_log UNION ALL SELECT user_id, email FROM user_dim)"

IDENTITY_CLUSTERS = f"{_cluster_ctes(_ALL_IMAGES)} SELECT * FROM clusters"

GOLDEN_USER_HISTORY = f"""
{_cluster_ctes(f"(FROM user_log WHERE {HAS_VALID_KEY_AND_SEQUENCE})")},
points AS (
    SELECT *, cluster_id AS person_id FROM user_log JOIN clusters USING (user_id) WHERE {HAS_VALID_KEY_AND_SEQUENCE}
    QUALIFY id = max(id) OVER (PARTITION BY cluster_id, ts_db)
)
SELECT person_id, user_id, first_name, last_name, email, actual_from, actual_to, is_actual
FROM {chained("points", "person_id")}
"""

EMAIL_CONCURRENT_HOLDERS = f"""
WITH held AS (
    SELECT *, lower(trim(email, ' ')) AS address
    FROM user_dim WHERE user_id IS NOT NULL AND {HAS_DURATION}
),
crowds AS (
    SELECT m.address, m.moment, count(DISTINCT h.user_id) AS holders
    FROM (SELECT DISTINCT address, actual_from AS moment FROM held) m
    JOIN held h ON h.address = m.address AND h.actual_from <= m.moment
               AND (h.actual_to IS NULL OR h.actual_to > m.moment)
    GROUP BY ALL
)
SELECT address, holders AS peak_holders, moment AS peak_from,
       (SELECT count(DISTINCT user_id) FROM held h WHERE h.address = c.address) AS all_holders
FROM crowds c WHERE holders > 1
QUALIFY row_number() OVER (PARTITION BY address ORDER BY holders DESC, moment) = 1
"""


def _within_one_edit_sql(column: str) -> str:
    """Build a predicate for an edit distance of exactly one code point.

    DuckDB's levenshtein counts bytes, so the comparison is written out explicitly.
    """
    a, b = f"a.{column}", f"b.{column}"
    return f"""({a} <> {b} AND list_bool_or([
        left({a}, i) = left({b}, i) AND (
            substr({a}, i + 2) IN (substr({b}, i + 1), substr({b}, i + 2))
            OR substr({a}, i + 1) = substr({b}, i + 2)
        )
        FOR i IN range(least(length({a}), length({b})) + 1)
    ]))"""


SIMILAR_USER_PAIRS = f"""
WITH people AS (
    SELECT user_id, birthday, lower(trim(first_name, ' ')) AS given,
           lower(trim(last_name, ' ')) AS surname, lower(trim(email, ' ')) AS address
    FROM {CURRENT_USERS}
)
SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, a.birthday,
       (a.given <> b.given OR a.surname <> b.surname)::BIGINT AS distance,
       a.address = b.address AS same_email
FROM people a JOIN people b ON a.birthday = b.birthday AND a.user_id < b.user_id
WHERE a.given = b.given AND (a.surname = b.surname OR {_within_one_edit_sql("surname")})
   OR a.surname = b.surname AND {_within_one_edit_sql("given")}
"""
