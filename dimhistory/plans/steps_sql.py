"""DuckDB SQL that computes the expected results of the queries in ``steps``."""

from dimhistory.plans.common_sql import (
    RECENCY_RANK,
    OPEN_VALIDITY_COLUMNS,
    PAYLOAD_COLUMNS,
    cycle,
    loaded,
    mark,
    staged,
)

SCAN_CHANGE_LOG = f"SELECT {PAYLOAD_COLUMNS} FROM user_log"

HIGH_WATER_MARK = f"SELECT {mark()} AS mark"

INCREMENTAL_FILTER = f"SELECT * FROM user_log WHERE ts_db > {mark()}"

LATEST_PER_KEY = f"SELECT * FROM user_log QUALIFY {RECENCY_RANK} = 1"

STAGE_BATCH = f"SELECT {PAYLOAD_COLUMNS} FROM {staged()}"

BATCH_COUNTS = f"""
SELECT *, CASE WHEN staged_rows = 0 THEN 'skip' WHEN dimension_rows = 0 THEN 'full'
               ELSE 'incremental' END AS mode
FROM (SELECT (SELECT count(*) FROM {staged()}) AS staged_rows,
             (SELECT count(*) FROM user_dim) AS dimension_rows)
"""

_CURRENT_VERSION_SUBQUERY = (
    "FROM user_dim d WHERE d.user_id = s.user_id AND d.is_actual"
)
_CHANGE_FLAGS = ", ".join(
    f"EXISTS ({_CURRENT_VERSION_SUBQUERY} AND d.{name} IS DISTINCT FROM s.{name}) AS {name}_differs"
    for name in ("first_name", "last_name", "email", "birthday")
)

DETECT_CHANGES = f"""
SELECT user_id, ts_db,
       CASE WHEN NOT EXISTS (FROM user_dim d WHERE d.user_id = s.user_id) THEN 'new'
            WHEN NOT EXISTS ({_CURRENT_VERSION_SUBQUERY}) THEN 'no_current'
            WHEN first_name_differs OR last_name_differs OR email_differs THEN 'changed'
            ELSE 'unchanged' END AS status,
       first_name_differs, last_name_differs, email_differs, birthday_differs
FROM (SELECT *, {_CHANGE_FLAGS} FROM {staged()} s) s
"""

OPEN_VERSIONS = f"SELECT {PAYLOAD_COLUMNS}, {OPEN_VALIDITY_COLUMNS} FROM {staged()}"

CLOSE_CHANGED = f"{cycle()} SELECT * FROM closed"

CHANGED_VERSIONS = f"""
{cycle()} SELECT * EXCLUDE (action, id) FROM inserted WHERE action = 'successor'
"""

NEW_KEYS = f"{cycle()} SELECT * EXCLUDE (action, id) FROM inserted WHERE action = 'new'"

ASSIGN_SURROGATE_KEYS = f"{cycle()} SELECT id, action, user_id FROM inserted"

SCD2_CHANGESET = (
    f"{cycle()} SELECT * FROM inserted UNION ALL SELECT 'close', * FROM closed"
)

SCD2_FULL_LOAD = f"SELECT * FROM {loaded(dimension='(FROM user_dim WHERE FALSE)')}"

SCD2_MERGE = f"SELECT * FROM {loaded()}"

_INTERIM_DIMENSION = loaded(
    "(FROM user_log WHERE arrived_at <= TIMESTAMP '2026-06-01')"
)

SCD2_RUN_BATCH = (
    f"WITH interim AS {_INTERIM_DIMENSION} SELECT * FROM {loaded(dimension='interim')}"
)

WRITE_DIMENSION = "SELECT * FROM user_dim"

JDBC_SOURCE_SINK = "SELECT * FROM user_dim"
