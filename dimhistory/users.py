"""The user dimension spec and the schemas of its related tables."""

from dimhistory.spec import DimensionSpec

TRACKED_COLUMNS = ("first_name", "last_name", "email")
IMAGE_COLUMNS = (
    "user_id",
    "first_name",
    "last_name",
    "birthday",
    "email",
    "created_at",
    "updated_at",
)

USERS = DimensionSpec(
    key=("user_id",),
    sequence="ts_db",
    tracked=TRACKED_COLUMNS,
    carried=("birthday", "created_at", "updated_at"),
    tie_break=("id",),
    required=TRACKED_COLUMNS,
)

# Action types that move money or can lock the owner out of the account.
SENSITIVE_ACTIONS = ("payment", "refund", "password_reset")

# Placeholder values that replace personal data in an erased user's versions.
ERASED_VALUES = {
    "first_name": "erased",
    "last_name": "erased",
    "birthday": None,
    "email": "erased",
}

IMAGE_SCHEMA = (
    "user_id string, first_name string, last_name string, birthday date, email string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
# Loads need only the base schema. Replays and late-arrival reports also need the arrival time.
BASE_LOG_SCHEMA = f"id bigint, {IMAGE_SCHEMA}, ts_db timestamp_ntz"
LOG_SCHEMA = f"{BASE_LOG_SCHEMA}, arrived_at timestamp_ntz"
DIMENSION_SCHEMA = (
    f"id bigint, {IMAGE_SCHEMA}, ts_db timestamp_ntz, "
    "actual_from timestamp_ntz, actual_to timestamp_ntz, is_actual boolean"
)
INBOX_SCHEMA = (
    "record_no bigint, batch_id bigint, first_name string, last_name string, "
    "birthday timestamp_ntz, email string, created_at timestamp_ntz, updated_at timestamp_ntz, "
    "id string"
)
LINES_SCHEMA = "line_no bigint, body string"
EDITS_SCHEMA = (
    "edit_id bigint, log_id bigint, first_name string, last_name string, email string, "
    "edited_at timestamp_ntz"
)
ACTIONS_SCHEMA = "action_id bigint, user_id string, kind string, amount_cents bigint, occurred_at timestamp_ntz"
POLLS_SCHEMA = "poll_id bigint, polled_at timestamp_ntz"
ERASURES_SCHEMA = "request_id bigint, user_id string, requested_at timestamp_ntz"
MATCH_LABELS_SCHEMA = (
    "pair_id bigint, user_id_a string, user_id_b string, same_person boolean, "
    "reviewed_at timestamp_ntz"
)
