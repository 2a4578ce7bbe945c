"""DuckDB SQL fragments shared by the expected-result queries.

The SQL expresses each rule as directly as possible, without optimizing for scale, so that it is an
independent check of the Spark code.
"""

MIN_WATERMARK = "TIMESTAMP '1900-01-01'"
FIXED_NOW = "TIMESTAMP '2026-06-30'"

IMAGE_COLUMNS = (
    "user_id, first_name, last_name, birthday, email, created_at, updated_at"
)
PAYLOAD_COLUMNS = f"{IMAGE_COLUMNS}, ts_db"
TRACKED_COLUMNS = "(first_name, last_name, email)"
OPEN_VALIDITY_COLUMNS = (
    "ts_db AS actual_from, NULL::TIMESTAMP AS actual_to, TRUE AS is_actual"
)

HAS_VALID_KEY_AND_SEQUENCE = f"user_id IS NOT NULL AND ts_db > {MIN_WATERMARK}"
HAS_DURATION = (
    "actual_from IS NOT NULL AND (actual_to IS NULL OR actual_to > actual_from)"
)
RECENCY_RANK = (
    "row_number() OVER (PARTITION BY user_id ORDER BY ts_db DESC NULLS LAST, id DESC)"
)

# Valid log rows, deduplicated on (user_id, ts_db) by keeping the highest id.
DEDUPLICATED_LOG = f"""(
    SELECT * FROM user_log WHERE {HAS_VALID_KEY_AND_SEQUENCE}
    QUALIFY id = max(id) OVER (PARTITION BY user_id, ts_db)
)"""

CURRENT_USERS = """(
    SELECT * FROM user_dim WHERE is_actual AND user_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY user_id)
)"""

UUID_PATTERN = (
    "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"
)
MISSING_FIELD = "(first_name IS NULL OR last_name IS NULL OR email IS NULL)"
BAD_ID = f"(id IS NOT NULL AND NOT regexp_full_match(id, {UUID_PATTERN}))"
CONFORMED_COLUMNS = """
    lower(id) AS user_id, first_name, last_name, birthday::DATE AS birthday, email,
    created_at, updated_at
"""

# The log rows produced by ingesting the valid inbox batches.
INGESTED_ROWS = f"""(
    SELECT (SELECT greatest(max(id), 0) FROM user_log)
               + row_number() OVER (ORDER BY record_no) AS id,
           {CONFORMED_COLUMNS}, {FIXED_NOW} AS ts_db, {FIXED_NOW} AS arrived_at
    FROM user_inbox
    WHERE batch_id NOT IN (SELECT batch_id FROM user_inbox WHERE {MISSING_FIELD} OR {BAD_ID})
)"""


def mark(dimension: str = "user_dim") -> str:
    return f"(SELECT coalesce(max(ts_db), {MIN_WATERMARK}) FROM {dimension})"


def staged(log: str = "user_log", dimension: str = "user_dim") -> str:
    return f"(SELECT * FROM {log} WHERE ts_db > {mark(dimension)} QUALIFY {RECENCY_RANK} = 1)"


def tracked_columns_differ(left: str, right: str) -> str:
    columns = ("first_name", "last_name", "email")
    return (
        "("
        + " OR ".join(f"{left}.{column} <> {right}.{column}" for column in columns)
        + ")"
    )


def domain(email: str) -> str:
    domain_expr = f"lower(trim(string_split({email}, '@')[-1], ' '))"
    return f"CASE WHEN contains({email}, '@') THEN {domain_expr} ELSE '(none)' END"


def version_as_of_sql(user_id: str, as_of: str) -> str:
    """Build a lateral subquery that looks up the user version valid at ``as_of``."""
    return f"""LATERAL (
        SELECT * FROM user_dim v
        WHERE v.user_id = {user_id} AND v.actual_from <= {as_of}
          AND (v.actual_to IS NULL OR v.actual_to > {as_of})
        ORDER BY v.actual_from DESC, v.id DESC LIMIT 1
    )"""


def cycle(log: str = "user_log", dimension: str = "user_dim") -> str:
    """Build the CTEs for one load cycle: ``staged``, ``closed``, ``inserted`` and ``loaded``."""
    return f"""
    WITH stored AS (SELECT * FROM {dimension}),
    staged AS {staged(log, "stored")},
    closed AS (
        SELECT d.* REPLACE (s.ts_db AS actual_to, FALSE AS is_actual)
        FROM stored d JOIN staged s ON d.user_id = s.user_id
        WHERE d.is_actual AND {tracked_columns_differ("d", "s")}
    ),
    kept AS (
        SELECT * FROM stored WHERE id NOT IN (SELECT id FROM closed)
        UNION ALL SELECT * FROM closed
    ),
    arriving AS (
        SELECT 'successor' AS action, * FROM staged s
        WHERE EXISTS (FROM kept d WHERE d.user_id = s.user_id AND d.actual_to = s.ts_db)
        UNION ALL
        SELECT 'new', * FROM staged s WHERE NOT EXISTS (FROM kept d WHERE d.user_id = s.user_id)
    ),
    inserted AS (
        SELECT action,
               (SELECT coalesce(max(id), 0) FROM stored)
                   + row_number() OVER (ORDER BY action DESC, user_id NULLS LAST) AS id,
               {PAYLOAD_COLUMNS}, {OPEN_VALIDITY_COLUMNS}
        FROM arriving
    ),
    loaded AS (SELECT * FROM kept UNION ALL SELECT * EXCLUDE (action) FROM inserted)
    """


def loaded(log: str = "user_log", dimension: str = "user_dim") -> str:
    return f"({cycle(log, dimension)} SELECT * FROM loaded)"


def polling_ctes(initial_dimension: str = "(FROM user_dim WHERE FALSE)") -> str:
    """Build the ``schedule`` CTE, which numbers each poll as ``turn``, and the ``states`` CTE.

    ``states`` holds the dimension after each poll, plus one placeholder row per poll with a null id
    that keeps the recursion going while the dimension is empty.
    """
    next_poll = "(FROM schedule WHERE turn = (SELECT max(turn) + 1 FROM states))"
    visible_log = (
        f"(FROM user_log WHERE arrived_at <= (SELECT polled_at FROM {next_poll}))"
    )
    previous_state = "(SELECT * EXCLUDE (turn) FROM states WHERE id IS NOT NULL)"
    placeholder = "UNION ALL BY NAME SELECT NULL::BIGINT AS id"
    return f"""
    WITH RECURSIVE
    schedule AS (SELECT *, row_number() OVER (ORDER BY polled_at, poll_id) AS turn FROM polls),
    states AS (
        SELECT 0::BIGINT AS turn, * FROM (FROM {initial_dimension} {placeholder})
        UNION ALL
        SELECT p.turn, d.* FROM {next_poll} p, (FROM {loaded(visible_log, previous_state)} {placeholder}) d
    )
    """


LAST_STATE = """
SELECT * EXCLUDE (turn) FROM states WHERE id IS NOT NULL AND turn = (SELECT count(*) FROM polls)
"""


def chained(source: str, key: str = "user_id") -> str:
    """Build a subquery for the rows that open an SCD2 version, with their validity intervals.

    ``source`` must have one row per key and ``ts_db``.
    """
    return f"""(
        SELECT *, ts_db AS actual_from, lead(ts_db) OVER in_time AS actual_to,
               lead(ts_db) OVER in_time IS NULL AS is_actual
        FROM (
            SELECT * FROM {source}
            QUALIFY {TRACKED_COLUMNS}
                IS DISTINCT FROM lag({TRACKED_COLUMNS}) OVER (PARTITION BY {key} ORDER BY ts_db)
        )
        WINDOW in_time AS (PARTITION BY {key} ORDER BY ts_db)
    )"""
