"""Parse and normalize names, emails and identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_substr, substring_index, trim, when

from dimhistory.functions.logic import column

# Matches a hyphenated UUID, case-insensitively.
UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def is_uuid(text: Column | str) -> Column:
    # Unlike $, \z rejects a trailing newline.
    return column(text).rlike(rf"\A{UUID_PATTERN}\z")


def first_uuid(text: Column | str) -> Column:
    """Extract the first UUID in a string as lowercase, or null if there is none."""
    return lower(regexp_substr(text, lit(UUID_PATTERN)))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string."""
    return lower(trim(text))


def email_domain(email: Column | str) -> Column:
    """Return the normalized text after the last ``@``, or ``(none)`` if no ``@``. Null stays null."""
    has_domain = column(email).contains("@")
    return when(has_domain, normalize_text(substring_index(email, "@", -1))).when(
        ~has_domain, "(none)"
    )


def is_identifying_email(email: Column | str) -> Column:
    """Check that a normalized email is real, not a placeholder shared by unrelated users."""
    return column(email).contains("@") & ~column(email).endswith(".invalid")
