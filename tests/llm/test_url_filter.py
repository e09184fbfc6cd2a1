"""Tests for the as-of join of captures to a blocklist, using fixed cases and a Python reference."""

import random
from collections import Counter
from datetime import datetime, timedelta

from furrow.llm.url_filter import ACTIONS, classify_captures
from tests.support import make_df, collect_sorted

CAPTURES_SCHEMA = (
    "url string, fetched_at timestamp_ntz, host string, verdict string, row int"
)
ENTRIES_SCHEMA = (
    "pattern string, action string, category string, listed_at timestamp_ntz, "
    "expires_at timestamp_ntz"
)


def timestamp_at(hours):
    return None if hours is None else datetime(2024, 3, 30) + timedelta(hours=hours)


def get_verdicts(spark, captures, entries):
    """Return the verdict and matched pattern for each (url, hour), in input order."""
    capture_rows = [
        (url, timestamp_at(hour), "other", "stale", index)
        for index, (url, hour) in enumerate(captures)
    ]
    entry_rows = [
        (pattern, action, "c", timestamp_at(start), timestamp_at(end))
        for pattern, action, start, end in entries
    ]
    classified_df = classify_captures(
        make_df(spark, CAPTURES_SCHEMA, capture_rows),
        make_df(spark, ENTRIES_SCHEMA, entry_rows),
    )
    results = collect_sorted(
        classified_df, "row", "host", "blocked", "verdict", "pattern"
    )
    assert all(row[1:3] == ("other", row[3] == "block") for row in results)
    return [row[3:] for row in results]


def test_time_boundaries_and_url_normalisation(spark):
    entries = [
        ("bad.example", "block", 10, None),
        ("bad.example", "remove", 50, None),
        ("BAD.example/", "block", 5000, 5001),
        ("bad.example/help", "allow", 20, 30),
        ("safe.bad.example", "allow", 0, None),
        ("tie.example", "allow", 0, None),
        ("tie.example", "block", 0, None),
        ("tie.example", "block", 0, None),
        *(("odd.example", action, 0, None) for action in (None, "purge")),
        ("odd.example", "block", None, None),
        ("odd.example", "block", 9, 3),
        (None, "block", 0, None),
    ]
    blocked = ("block", "bad.example")
    unlisted = ("unlisted", None)
    cases = [
        ("http://bad.example/", 9.999, unlisted),
        ("http://bad.example/", 10, blocked),
        ("http://bad.example/", 10, blocked),
        ("http://bad.example/", 50, unlisted),
        ("http://bad.example/", 5000.5, blocked),
        ("http://bad.example/", 5001, unlisted),
        (" HTTPS://me:pw@WWW.Bad.Example.:8080?x=/help", 25, blocked),
        ("bad.example//help/faq#top", 25, ("allow", "bad.example/help")),
        ("http://bad.example/help", 30, blocked),
        ("http://bad.example/helpless", 25, blocked),
        ("http://safe.bad.example/help", 25, ("allow", "safe.bad.example")),
        ("http://notbad.example/bad.example", 25, unlisted),
        ("http://bad.example@good.example/", 25, unlisted),
        (f"http://{'a.' * 20_000}bad.example{'/b' * 20_000}", 25, blocked),
        ("http://tie.example", 1, ("block", "tie.example")),
        ("http://odd.example", 12, unlisted),
        ("http://[::1]:80/", 12, unlisted),
        ("http://bad.example/", None, ("undated", None)),
        *(
            (url, 25, ("unreadable", None))
            for url in (None, "", "http:///x", "not a url")
        ),
    ]
    assert get_verdicts(spark, [case[:2] for case in cases], entries) == [
        case[2] for case in cases
    ]


def test_skewed_host_with_long_history_matches_reference(spark):
    rng = random.Random(1)
    patterns = ["example", "hot.example", "hot.example/a", "www.hot.example"]

    def random_hour():
        return rng.choice([rng.randrange(100) / 4, rng.randrange(-600_000, 600_000)])

    entries = [
        (
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start,
            start + rng.choice([1, 30, 10**6]),
        )
        for start in (random_hour() for _ in range(400))
    ]
    patterns_by_url = {"hot.example/b": patterns[:2], "hot.example/a/1": patterns[:3]}
    patterns_by_url["www.hot.example/a"] = patterns
    captures = [(rng.choice(list(patterns_by_url)), random_hour()) for _ in range(1500)]

    def get_reference_verdict(url, fetched_at):
        for pattern in reversed(patterns_by_url[url]):
            prior_entries = [
                (start, ACTIONS.index(action), end, action)
                for entry_pattern, action, start, end in entries
                if entry_pattern == pattern and start <= fetched_at
            ]
            *_, end, action = max(prior_entries, default=(fetched_at, "remove"))
            if fetched_at < end and action != "remove":
                return action, pattern
        return "unlisted", None

    expected = [get_reference_verdict(*capture) for capture in captures]
    assert (
        get_verdicts(spark, captures, entries) == expected
        and len(Counter(expected)) == 9
    )


def test_empty_tables(spark):
    assert get_verdicts(spark, [("http://a.example/x", 1)], []) == [("unlisted", None)]
    assert get_verdicts(spark, [], [("a.example", "block", 0, None)]) == []
