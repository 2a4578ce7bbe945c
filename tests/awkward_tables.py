"""Generate small input tables with a high density of edge cases.

All names, emails and malformed values are synthetic. Timestamps are drawn from a few dozen instants
and other values from short lists, so ties, overlaps and duplicates are common. The data is skewed:
one user accounts for a third of all rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dimhistory.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

FIRST_NAMES = ["Ann", "ann ", "Anna", "Änn", "An", ""]
LAST_NAMES = ["Lee", "Le", 'L"e,\n\\', "NULL"]
SHARED_EMAILS = [
    "a@example.com",
    " A@Example.com",
    "a@b@example.org ",
    "",
    "none@unset.invalid",
]
KINDS = ["sign_in", "payment", "refund", "password_reset", "Payment", None]

# Query cutoff timestamps, one inside a DST transition, and offsets that hit the query thresholds.
_BASE_TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),
    *(datetime(2026, month, day) for month, day in [(4, 1), (5, 1), (5, 11), (5, 15)]),
    *(datetime(2026, month, day) for month, day in [(5, 25), (6, 1), (6, 15), (6, 22)]),
]
_OFFSETS = [-0.000001, 0, 40, 119.999999, 120, 600, 3600, 3600.000001]
TIMESTAMPS = [
    base_ts + timedelta(seconds=offset)
    for base_ts in _BASE_TIMESTAMPS
    for offset in _OFFSETS
]
_EARLY_TIMESTAMPS = TIMESTAMPS[: len(TIMESTAMPS) // 2]
_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1900, 1, 1),
    datetime(1899, 12, 31),
    datetime(1969, 12, 31, 23, 59),
]


def user(number: int) -> str:
    return f"0000000a-0000-4000-8000-{number:012d}"


class _TestDataGenerator(random.Random):
    def sometimes_null(self, value, null_probability=0.08):
        return None if self.random() < null_probability else value

    def user_number(self, users):
        return 0 if self.random() < 1 / 3 else self.randint(1, users)

    def image(self, users=60):
        number = self.user_number(users)
        # Consecutive users share an email, which links some of them into long transitive chains.
        user_emails = [
            f"user{number + offset}@example.net"
            for offset in (0, 0, 0, number % 12 > 0)
        ]
        use_default_name = self.random() < 0.5
        return {
            "user_id": self.sometimes_null(user(number)),
            "first_name": (
                FIRST_NAMES[number % 3]
                if use_default_name
                else self.choice(FIRST_NAMES)
            ),
            "last_name": LAST_NAMES[0] if use_default_name else self.choice(LAST_NAMES),
            "birthday": self.sometimes_null(date(1990, 1, self.choice([1, 1, 1, 2]))),
            "email": self.choice(SHARED_EMAILS if number % 7 == 0 else user_emails),
            "created_at": self.sometimes_null(TIMESTAMPS[1]),
            "updated_at": self.sometimes_null(self.choice(TIMESTAMPS[:2])),
        }

    def log_row(self, row_id):
        ts_index = self.randrange(len(TIMESTAMPS))
        delay = self.choice([0, 0, 0, 1, -2, self.randrange(30)])
        return self.image() | {
            "id": row_id,
            "ts_db": (
                self.choice(_EDGE_CASE_TIMESTAMPS)
                if self.random() < 0.08
                else TIMESTAMPS[ts_index]
            ),
            "arrived_at": TIMESTAMPS[
                max(0, min(ts_index + delay, len(TIMESTAMPS) - 1))
            ],
        }

    def version(self, row_id):
        start = self.choice(_EARLY_TIMESTAMPS)
        nearby_end = TIMESTAMPS[TIMESTAMPS.index(start) + self.randrange(4)]
        end = self.choice([None, nearby_end, nearby_end, self.choice(TIMESTAMPS)])
        return self.image(users=40) | {
            "id": row_id,
            "ts_db": self.sometimes_null(
                self.choice([start] * 5 + [self.choice(_EARLY_TIMESTAMPS)])
            ),
            "actual_from": self.sometimes_null(start),
            "actual_to": end,
            "is_actual": self.sometimes_null((end is None) != (self.random() < 0.1)),
        }

    def record(self):
        row_image = self.image(users=80)
        user_id = row_image.pop("user_id")
        malformed_ids = [user_id and user_id.upper(), "n/a", f"{user_id}\n"]
        return row_image | {
            "id": self.choice(malformed_ids) if self.random() < 0.1 else user_id,
            "email": self.sometimes_null(row_image["email"], 0.03),
            "birthday": self.sometimes_null(datetime(1990, 1, 1, 23, 59, 59)),
        }

    def action(self, action_id):
        return {
            "action_id": action_id,
            "user_id": self.sometimes_null(user(self.user_number(70))),
            "kind": self.choice(KINDS),
            "amount_cents": self.choice([None, 250, -100]),
            "occurred_at": self.sometimes_null(self.choice(TIMESTAMPS)),
        }

    def ids(self, count):
        return self.sample(range(1, 3 * count), count)

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Return generated rows for every input table, keyed by table name."""
    gen = _TestDataGenerator(seed)
    log_rows = [gen.log_row(row_id) for row_id in gen.ids(420)]
    retries = [row | {"id": 2000 + i} for i, row in enumerate(gen.sample(log_rows, 20))]
    rates = [0.0, -0.0, 0.1, float("nan"), None]
    ship_dates = [
        None,
        datetime(1900, 1, 1),
        *(datetime(year, 1, 1) for year in range(1997, 2001)),
    ]
    event_times = [datetime(2024, 1, day) for day in (1, 7, 8, 15, 16, 22)]
    return {
        "user_log": log_rows + retries,
        "user_dim": [gen.version(row_id) for row_id in gen.ids(200)],
        "polls": [
            {"poll_id": poll_id, "polled_at": TIMESTAMPS[ts_index]}
            for poll_id, ts_index in [(5, 66), (1, 20), (4, 44), (2, 44), (3, 52)]
        ],
        "user_inbox": [
            gen.record() | {"record_no": record_no, "batch_id": gen.randrange(12)}
            for record_no in gen.ids(60)
        ],
        "user_lines": [
            {
                "line_no": line_no,
                "body": json.dumps(gen.record(), default=datetime.isoformat),
            }
            for line_no in gen.ids(40)
        ],
        "user_edits": [
            {
                name: gen.sometimes_null(value, 0.4)
                for name, value in gen.image().items()
            }
            | {"log_id": gen.choice([None, 0, log_rows[0]["id"], edit_id])}
            | {"edit_id": edit_id, "edited_at": TIMESTAMPS[-1]}
            for edit_id in gen.ids(40)
        ],
        "user_extract": gen.with_repeats([gen.image() for _ in range(90)]),
        "user_actions": gen.with_repeats(
            [gen.action(action_id) for action_id in gen.ids(300)]
        ),
        "erasure_requests": [
            {
                "request_id": request_id,
                "user_id": user_id,
                "requested_at": TIMESTAMPS[-1],
            }
            for request_id, user_id in enumerate(
                [user(1), user(1), user(2).upper(), user(999), None]
            )
        ],
        "match_labels": [
            {
                "pair_id": pair_id,
                "user_id_a": user(gen.user_number(70)),
                "user_id_b": user(gen.user_number(70)),
                "same_person": gen.choice([True, False, None]),
                "reviewed_at": gen.choice(
                    [datetime(2026, 7, 1), datetime(2026, 7, 6), None]
                ),
            }
            for pair_id in gen.ids(60)
        ],
        "events": gen.with_repeats(
            [
                {
                    "event_id": gen.randrange(40),
                    "ts": gen.sometimes_null(gen.choice(event_times)),
                    "user_id": gen.sometimes_null(gen.user_number(15)),
                    "event_type": gen.choice(["view", "View", None]),
                }
                for _ in range(150)
            ]
        ),
        "lineitem": [
            {
                "l_orderkey": gen.randrange(2),
                "l_partkey": gen.sometimes_null(gen.user_number(12)),
                "l_suppkey": gen.sometimes_null(gen.randrange(3)),
                "l_linenumber": gen.choice([1, None]),
                "l_discount": gen.choice(rates),
                "l_tax": gen.choice(rates[2:]),
                "l_shipdate": gen.choice(ship_dates),
            }
            for _ in range(400)
        ],
    }


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        columns = [column.split() for column in schema_ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
