import random
from collections import Counter
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql.functions import lit

from dimhistory.llm.url_filter import ACTIONS, apply_url_rules, validity_intervals
from tests.support import to_multiset, get_executed_plan, make_df, timestamp_at_minute

# All URLs and filter lists in this module are synthetic.
HOSTS = ["site.example", "a.site.example", "b.a.site.example", "mysite.example"]
PATHS = ["", "/en", "/en/1", "/english", "/en/1/deep"]


def make_entries_df(spark, rows):
    entries = [
        (pattern, action, timestamp_at_minute(start), timestamp_at_minute(end))
        for pattern, action, start, end in rows
    ]
    schema = "pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
    return make_df(spark, entries, schema).withColumn("host", lit("clash"))


def make_captures_df(spark, rows):
    schema = "url string, fetched_at timestamp_ntz"
    captures_df = make_df(
        spark, [(url, timestamp_at_minute(minute)) for url, minute in rows], schema
    )
    conflicting_columns = "row salt labels host path entry action".split()
    return captures_df.withColumns({name: lit(name) for name in conflicting_columns})


def find_matching_entry(url, fetched_at, entries):
    """Return the matching pattern and action for a capture by brute-force search."""
    if url is None or fetched_at is None:
        return None, None
    parsed_url, latest = urlsplit(url), {}
    for pattern, action, listed_at, expires_at in entries:
        pattern = pattern.rstrip("/")
        host, slash, path = pattern.partition("/")
        is_match = f".{parsed_url.hostname}".endswith(f".{host}")
        is_match &= f"{parsed_url.path}/".startswith(f"{slash}{path}/")
        rank = (
            listed_at or datetime.min,
            ACTIONS.index(action),
            expires_at or datetime.max,
        )
        if is_match and rank[0] <= fetched_at:
            key = (len(host), len(path), pattern)
            latest[key] = max(rank, latest.get(key, rank))
    active = [
        key
        for key, (_, action_index, end) in latest.items()
        if action_index and fetched_at < end
    ]
    return (max(active)[2], ACTIONS[latest[max(active)][1]]) if active else (None, None)


def test_url_rules_match_brute_force_reference(either_spark):
    rng = random.Random(1)
    minutes = [None, *range(30)]

    def generate_url():
        return rng.choice(HOSTS) + rng.choice(PATHS)

    entries = [
        (generate_url(), rng.choice(ACTIONS), *rng.choices(minutes, k=2))
        for _ in range(120)
    ]
    captures = [
        (f"https://{generate_url()}?q=1", rng.choice(minutes)) for _ in range(300)
    ] + [(None, 3)]
    entries_df = make_entries_df(either_spark, entries * 2)
    captures_df = make_captures_df(either_spark, captures * 2)
    entry_rows = entries_df.drop("host").collect()
    result_df = apply_url_rules(captures_df, entries_df).select(
        "url", "fetched_at", "pattern", "action"
    )
    assert to_multiset(result_df) == Counter(
        (
            url,
            timestamp_at_minute(minute),
            *find_matching_entry(url, timestamp_at_minute(minute), entry_rows),
        )
        for url, minute in captures * 2
    )
    assert "Python" not in get_executed_plan(result_df)


def test_converts_entries_to_validity_intervals(spark):
    entries = [
        *(("a.example", "block", None, None), ("a.example", "remove", 5, None)),
        *(("A.example.", "allow", 9, None), ("http://a.example/", "block", 9, 12)),
        *(("a.example/x/", "allow", 3, None), ("b.example", "block", 4, 4)),
        *(
            (None, "block", 1, None),
            ("", "block", 1, None),
            ("c.example", None, 1, None),
        ),
    ]
    assert to_multiset(
        validity_intervals(make_entries_df(spark, entries))
    ) == to_multiset(
        [
            ("a.example", "", "block", None, timestamp_at_minute(5)),
            ("a.example", "", "block", timestamp_at_minute(9), timestamp_at_minute(12)),
            ("a.example", "x", "allow", timestamp_at_minute(3), None),
        ]
    )


def test_rules_match_only_on_url_host_and_path(spark):
    blocked_urls = [
        "HTTP://User:x@WWW.Bad.Example.:8080/a#b",
        " bad.example ",
        "//bad.example?x=/y",
    ]
    blocked_urls += [
        "http://[::1]:80/",
        "http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000,
    ]
    allowed_urls = [
        "http://bad.example@good.example/",
        "http://good.example/bad.example",
        "",
        "::",
        None,
    ]
    entries_df = make_entries_df(
        spark, [("bad.example", "block", 1, None), ("[::1]", "block", 1, None)]
    )
    result_df = apply_url_rules(
        make_captures_df(spark, [(url, 1) for url in blocked_urls + allowed_urls]),
        entries_df,
    )
    assert to_multiset(result_df.select("url", "blocked", "host")) == to_multiset(
        [(url, url in blocked_urls, "host") for url in blocked_urls + allowed_urls]
    )


def test_empty_rules_block_nothing_and_empty_captures_return_no_rows(spark):
    result_df = apply_url_rules(
        make_captures_df(spark, [("http://a.example", 1)]), make_entries_df(spark, [])
    )
    assert [row.blocked for row in result_df.collect()] == [False]
    entries_df = make_entries_df(spark, [("a.example", "block", 0, None)])
    assert apply_url_rules(make_captures_df(spark, []), entries_df).isEmpty()
