"""Read-only audits and reports on the user change log, user dimension and related fact tables."""
