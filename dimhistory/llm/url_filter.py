"""Match captured pages against the blocklist and allowlist rules in effect at fetch time.

Rules are stored in an effective-dated table:

- ``pattern``: a host, which also matches its subdomains, with optional leading path segments.
- ``action``: ``block``, ``allow``, or ``remove``, which only ends the pattern's previous rule.
- ``listed_at``: when the rule takes effect; null means no lower bound.
- ``expires_at``: when the rule expires; null means never.

This module uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    btrim,
    col,
    concat_ws,
    explode,
    isnull,
    least,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
)

from dimhistory.llm.documents import unwrap_row, wrap_row
from dimhistory.llm.salting import salted_join
from dimhistory.operators.asof import as_of_join
from dimhistory.operators.folds import Lead
from dimhistory.operators.timeline import annotate
from dimhistory.workspace import materialize

# Ordered from least to most strict.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"


def validity_intervals(rules_df: DataFrame) -> DataFrame:
    """Return each rule's ``host``, ``path``, ``action``, ``valid_from`` and exclusive ``valid_to``.

    A rule is valid until it expires or is superseded by the next rule for its pattern. Null bounds
    are open-ended. Ties on pattern and date are broken by strictest action, then latest expiry.
    Rules with no host or an unknown action are ignored.
    """
    strictness = array_position(lit(list(ACTIONS)), col("action"))
    precedence = struct(strictness, isnull("expires_at"), "expires_at")
    labels, segments = _split_url("pattern")
    deduplicated_df = materialize(
        rules_df.filter((size(labels) > 0) & (strictness > 0))
        .groupBy(
            array_join(labels, ".").alias("host"),
            array_join(segments, "/").alias("path"),
            col("listed_at").alias("valid_from"),
        )
        .agg(max_by(struct("action", "expires_at"), precedence).alias("entry"))
    )
    timeline_df = annotate(
        deduplicated_df, ["host", "path"], ["valid_from"], replaced=Lead("valid_from")
    )
    valid_to = least("replaced", "entry.expires_at").alias("valid_to")
    return timeline_df.select(
        "host", "path", "entry.action", "valid_from", valid_to
    ).filter("action != 'remove' AND (valid_from < valid_to) IS NOT FALSE")


def apply_url_rules(captures_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Match each capture's ``url`` against the rules that were active at its ``fetched_at``.

    Adds ``blocked``, and the ``pattern``, ``action``, ``valid_from`` and ``valid_to`` of the most
    specific matching rule (longest host, then longest path). Host matching is case-insensitive;
    scheme, user, port, query and fragment are ignored.

    Captures with no matching rule, or a null URL or fetch time, are not blocked and get null rule
    columns. Duplicate captures are preserved. Empty input returns no rows, and an empty rule table
    blocks nothing. Captures and rules are merged into one timeline per pattern, split by time for
    skewed hosts, which avoids a many-to-many join.
    """
    intervals_df = materialize(validity_intervals(rules_df))
    max_labels, max_segments = intervals_df.agg(
        F.max(size(split("host", r"\."))), F.max(size(split("path", "/")))
    ).first()
    # Labels and segments beyond the deepest pattern cannot affect a match.
    labels, segments = _split_url("row.url")
    parsed_df = wrap_row(captures_df).withColumns(
        {
            "labels": reverse(F.slice(reverse(labels), 1, max_labels or 0)),
            "segments": F.slice(segments, 1, max_segments or 0),
            "fetched_at": col("row.fetched_at"),
        }
    )
    join_keys = ["labels", "segments", "fetched_at"]
    candidates_df = materialize(
        _explode_candidate_patterns(parsed_df.select(*join_keys).dropna().distinct())
    )
    latest_rules_df = as_of_join(
        candidates_df,
        intervals_df,
        ["host", "path"],
        "fetched_at",
        "valid_from",
        "action",
        "entry",
    )
    pattern = concat_ws("/", "host", nullif("path", lit("")))
    specificity = struct(length("host"), length("path"))
    best_matches_df = (
        latest_rules_df.filter(
            "entry IS NOT NULL AND (fetched_at < entry.valid_to) IS NOT FALSE"
        )
        .groupBy(*join_keys)
        .agg(
            max_by(col("entry").withField("pattern", pattern), specificity).alias(
                "entry"
            )
        )
    )
    rule_columns = ("pattern", "action", "valid_from", "valid_to")
    return unwrap_row(
        salted_join(parsed_df, best_matches_df, join_keys, "row.url", "left"),
        blocked=col("entry.action").eqNullSafe("block"),
        **{name: col("entry")[name] for name in rule_columns},
    )


def _split_url(url_column: str) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments."""
    trimmed = btrim(url_column, lit(" \t\r\n"))
    host, path = (regexp_extract(trimmed, _URL_PATTERN, group) for group in (1, 2))
    return array_remove(split(lower(host), r"\."), ""), array_remove(
        split(path, "/"), ""
    )


def _explode_candidate_patterns(urls_df: DataFrame) -> DataFrame:
    """Explode each URL into one row per combination of ``host`` suffix and ``path`` prefix."""
    host_suffixes = transform(
        "labels",
        lambda _, index: array_join(F.slice("labels", index + 1, size("labels")), "."),
    )
    path_prefixes = transform(
        sequence(lit(0), size("segments")),
        lambda depth: array_join(F.slice("segments", 1, depth), "/"),
    )
    return urls_df.withColumn("host", explode(host_suffixes)).withColumn(
        "path", explode(path_prefixes)
    )
