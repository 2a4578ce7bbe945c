"""DuckDB SQL for the expected results of the queries in ``ingestion``."""

from dimhistory.plans.common_sql import (
    BAD_ID,
    FIXED_NOW,
    CONFORMED_COLUMNS,
    INGESTED_ROWS,
    MISSING_FIELD,
    PAYLOAD_COLUMNS,
    UUID_PATTERN,
)

CONFORM_SCHEMA = f"SELECT record_no, {CONFORMED_COLUMNS} FROM user_inbox"

STAMP_INGEST_TIME = (
    f"SELECT *, {FIXED_NOW} AS ts_db, {FIXED_NOW} AS arrived_at FROM ({CONFORM_SCHEMA})"
)

APPEND_CHANGES = """
SELECT * REPLACE (row_number() OVER (ORDER BY arrived_at, id) AS id) FROM user_log
"""

INBOX_REJECTION_REPORT = f"""
SELECT batch_id, count(*) AS records,
       count(*) FILTER ({MISSING_FIELD}) AS missing_field,
       count(*) FILTER ({BAD_ID}) AS bad_id,
       NOT bool_or(invalid) AS accepted,
       min(record_no) FILTER (invalid) AS first_invalid,
       CASE WHEN bool_or(invalid) THEN count(*) FILTER (NOT invalid) ELSE 0 END AS held_up
FROM (SELECT *, {MISSING_FIELD} OR {BAD_ID} AS invalid FROM user_inbox)
GROUP BY batch_id
"""

INGEST_USER_BATCHES = f"SELECT * FROM {INGESTED_ROWS}"

APPEND_USER_UPDATES = """
SELECT e.edit_id,
       (SELECT greatest(max(id), 0) FROM user_log) + row_number() OVER (ORDER BY e.edit_id) AS id,
       l.user_id, coalesce(e.first_name, l.first_name) AS first_name,
       coalesce(e.last_name, l.last_name) AS last_name, l.birthday,
       coalesce(e.email, l.email) AS email, l.created_at,
       e.edited_at AS updated_at, e.edited_at AS ts_db, e.edited_at AS arrived_at
FROM user_edits e JOIN user_log l ON l.id = e.log_id
"""

# The database generates ids for new rows, so only existing rows have an expected id.
DATABASE_LOG_ROWS = f"""
WITH kept AS (
    SELECT * REPLACE (lower(user_id) AS user_id) FROM user_log
    WHERE user_id IS NULL OR regexp_full_match(user_id, {UUID_PATTERN})
)
SELECT id, {PAYLOAD_COLUMNS} FROM kept
UNION ALL SELECT NULL, {PAYLOAD_COLUMNS} FROM {INGESTED_ROWS}
UNION ALL SELECT NULL, {PAYLOAD_COLUMNS} FROM ({APPEND_USER_UPDATES.replace("JOIN user_log", "JOIN kept")})
"""
