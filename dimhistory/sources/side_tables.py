"""Names of the auxiliary tables that jobs commit alongside a change log or a dimension."""

# Tables in a change log store.
REFUSED_BATCHES = "refused_batches"
REFUSED_RECORDS = "refused_records"
QUARANTINED_LINES = "quarantined_lines"
UNMATCHED_EDITS = "unmatched_edits"
BAD_KEYS = "bad_keys"
TRAFFIC_CYCLES = "traffic_cycles"

# Tables in a dimension store.
STAGED = "staged"
ROLLED_BACK = "rolled_back"
QUARANTINE = "quarantine"
PLACEHOLDERS = "placeholders"
ERASURE_RECEIPTS = "erasure_receipts"

# Tables in either kind of store.
ARCHIVE = "archive"
