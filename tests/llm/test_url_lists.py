"""Test point-in-time matching of captures against URL lists. All hosts and lists are synthetic."""

import re
from collections import Counter
from random import Random

from signalmill.llm.url_lists import (
    find_active_listings,
    evaluate_captures,
    compute_validity_intervals,
)
from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tests.support import at, create_df, to_sorted_tuples


def when(seconds):
    return None if seconds is None else at(seconds)


def create_list_entries_df(*rows):
    """Create list entries from (list_name, pattern, action, seconds[, expiry_seconds]) tuples."""
    columns = "list_name", "pattern", "action", "dated", "expires_at"
    return create_df(
        [dict(zip(columns, (*row[:3], *map(when, row[3:])))) for row in rows],
        "list_name string, pattern string, action string, dated timestamp, expires_at timestamp",
    )


def create_captures_df(*rows):
    """Create captures with sequential IDs from (url, seconds) tuples."""
    return create_df(
        [
            {"id": n, "url": url, "fetched_at": when(seconds)}
            for n, (url, seconds) in enumerate(rows)
        ],
        "id int, url string, fetched_at timestamp",
    )


def test_converts_list_entries_to_validity_intervals():
    entries_df = create_list_entries_df(
        ("spam", "a.test", "remove", 0),
        *[("spam", "A.test.", "add", 10)] * 2,
        ("spam", "http://a.test/", "remove", 20),
        ("spam", "a.test", "add", 30, 35),
        ("spam", "a.test", "add", 30, 33),
        ("spam", "a.test", "add", 40),
        ("spam", "a.test", "remove", 40),
        ("spam", "a.test", "add", 45, 45),
        ("spam", "a.test", "add", 50),
        *[("spam", "a.test", None, 60), ("spam", "a.test", "remove", None)],
        *[
            ("spam", None, "add", 0),
            ("spam", "/path", "add", 0),
            (None, "a.test", "add", 0),
        ],
    )
    assert set(
        to_sorted_tuples(
            compute_validity_intervals(entries_df),
            "pattern",
            "valid_from",
            "valid_until",
        )
    ) == {
        ("a.test", at(start), when(end))
        for start, end in [(10, 20), (30, 35), (50, None)]
    }


def test_longest_active_pattern_takes_precedence():
    entries_df = create_list_entries_df(
        ("spam", "a.test", "add", 10, 20),
        ("fine", "a.test/docs", "add", 15),
        ("spam", "a.test/docs", "add", 15, 17),
        ("malware", "[::1]", "add", 0),
    )
    expected = {
        ("http://a.test", 9.999999): None,
        ("HTTPS://user:pw@www.A.Test.:8080/x?y#z", 10): "spam",
        ("a.test/x", 20): None,
        ("http://nota.test/?from=@a.test", 12): None,
        ("http://a.test//docs/page", 16): "fine",
        ("http://a.test/docs2", 16): "spam",
        ("http://[::1]:80/", 16): "malware",
        ("http://" + "x." * 5000 + "a.test" + "/y" * 5000, 16): "spam",
        ("http://a.test", None): None,
        ("", 12): None,
        (None, 12): None,
    }
    captures_df = with_conflicting_columns(
        create_captures_df(*expected), "pattern", "at", "host", "listing", "blocked"
    )
    result_df = evaluate_captures(
        captures_df.union(captures_df),
        with_conflicting_columns(entries_df, "domain", "url"),
        ["fine"],
    )
    assert Counter(
        to_sorted_tuples(result_df, "id", "listing.list_name", "blocked", "pattern")
    ) == {
        (n, list_name, list_name in ("spam", "malware"), "clutter"): 2
        for n, list_name in enumerate(expected.values())
    }
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


def test_resolves_path_dot_segments_before_matching():
    entries_df = create_list_entries_df(
        ("spam", "a.test", "add", 0),
        ("fine", "a.test/docs", "add", 0),
        ("spam", "b.test/./bad", "add", 0),
    )
    expected = {
        "http://a.test/docs/../bad": True,
        "http://a.test/docs/%2E%2e/bad": True,
        "http://a.test/docs/..": True,
        "http://a.test/bad/../docs/page": False,
        "http://a.test/docs/.../page?from=/../..": False,
        "http://b.test/../../x/.././bad": True,
        "http://b.test/bad/../good": False,
    }
    result_df = evaluate_captures(
        create_captures_df(*((url, 1) for url in expected)), entries_df, ["fine"]
    )
    assert dict(to_sorted_tuples(result_df, "url", "blocked")) == expected


def test_hot_domain_with_long_history_matches_changelog_replay(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng, changelog = Random(1), []
    for seconds in range(0, 400, 2):
        entry = rng.choice("xy"), rng.choice(["a.test", "a.test", "b.a.test", "c.test"])
        action = rng.choice(["add", "remove"])
        expiry = seconds + rng.randint(1, 30)
        changelog.append((*entry, action, seconds, expiry))
    captures = {
        (rng.choice(["a.test", "b.a.test", "d.test"]), n % 410) for n in range(900)
    }

    expected = set()
    for host, seconds in captures:
        latest_entries = {
            entry[:2]: entry for entry in changelog if entry[3] <= seconds
        }
        for list_name, pattern, action, _, expiry in latest_entries.values():
            if (
                action == "add"
                and seconds < expiry
                and f".{host}".endswith(f".{pattern}")
            ):
                expected.add((host, at(seconds), list_name, pattern))
    listings_df = find_active_listings(
        create_captures_df(*captures), create_list_entries_df(*changelog)
    )
    columns = "url", "fetched_at", "listing.list_name", "listing.pattern"
    assert to_sorted_tuples(listings_df, *columns) == sorted(expected)


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows():
    assert to_sorted_tuples(
        evaluate_captures(create_captures_df(("a.test", 0)), create_list_entries_df()),
        "blocked",
    ) == [(False,)]
    assert evaluate_captures(
        create_captures_df(), create_list_entries_df(("spam", "a.test", "add", 0))
    ).isEmpty()
