"""Tests for point-in-time classification of captures against URL lists. All hosts are synthetic."""

from random import Random

from storetrail.functions.times import HOUR
from storetrail.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    classify_captures,
    validity_intervals,
)
from tests.builders import at, make_df
from tests.comparison import assert_rows, assert_scalable
from tests.llm.builders import CONFLICTING_COLUMNS, with_conflicting_columns


def hour(offset):
    return None if offset is None else at(hours=offset)


def make_entries_df(spark, rows):
    schema = "list_name string, pattern string, action string, dated_at timestamp, expires_at timestamp"
    return with_conflicting_columns(
        make_df(spark, schema, [(*row[:3], hour(row[3]), hour(row[4])) for row in rows])
    )


def make_captures_df(spark, rows):
    return with_conflicting_columns(
        make_df(
            spark,
            "url string, fetched_at timestamp",
            [(url, hour(time)) for url, time in rows],
        )
    )


def test_builds_validity_intervals_from_list_entries(spark):
    history = [
        ("block", 0, None),
        ("remove", 2, None),
        ("block", 4, 5),
        ("block", 4, 6),
        ("block", 4, 6),
    ]
    history += [
        ("allow", 4, 9),
        ("block", 7, 7),
        ("allow", 8, None),
        ("block", None, None),
        ("ban", 9, None),
    ]
    rows = [
        ("spam", "https://A.example/x/", *entry)
        for entry in [*history, (None, 9, None)]
    ]
    rows += [
        (None, "a.example/x", "block", 1, None),
        *(
            ("spam", invalid_pattern, "block", 0, None)
            for invalid_pattern in (None, "/x")
        ),
    ]
    expected = [
        ("spam", "block", 0, 2),
        ("spam", "block", 4, 6),
        ("spam", "allow", 8, None),
        (None, "block", 1, None),
    ]
    assert_rows(
        validity_intervals(make_entries_df(spark, rows)),
        [
            (name, "a.example/x", action, hour(start), hour(end))
            for name, action, start, end in expected
        ],
    )


def test_verdicts_match_replay_of_list_history(spark):
    rng = Random(4)
    hosts = ["hot.example", "a.hot.example", "shot.example", "example"]
    paths = ["", "/a", "/a/b", "/ab"]
    history = [
        (
            rng.choice("xy"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            dated_at,
            dated_at + ttl,
        )
        for dated_at, ttl in (
            (rng.randrange(60), rng.choice([0, 2, 9, 99])) for _ in range(150)
        )
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-2, 70))
        for _ in range(600)
    ]

    def classify_by_replay(host, path, time):
        current_actions = {}
        for name, pattern, action, dated_at, expires_at in sorted(
            history, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4])
        ):
            if dated_at <= time:
                current_actions[name, pattern] = (
                    action if time < expires_at else "remove"
                )
        matches = [(0, 0, "unlisted", None)]
        for (_, pattern), action in current_actions.items():
            domain, _, path_prefix = f"{pattern}/".partition("/")
            if (
                action != "remove"
                and f".{host}".endswith(f".{domain}")
                and f"{path}/".startswith(f"/{path_prefix}")
            ):
                matches.append((len(domain), len(path_prefix), action, pattern))
        return f"http://{host}{path}", hour(time), *max(matches)[2:]

    captures_df = make_captures_df(
        spark, [(f"http://{host}{path}", time) for host, path, time in captures]
    )
    classified_df = classify_captures(
        captures_df, make_entries_df(spark, history), slice_width=7 * HOUR
    )
    assert_scalable(classified_df)
    assert_rows(
        classified_df.select("url", "fetched_at", "verdict", "pattern"),
        [classify_by_replay(*capture) for capture in captures],
    )


def test_handles_edge_case_urls_and_rows(spark):
    cases = [
        ("HTTPS://user:made-up@WWW.Bad.Example.:8080//x?q=1#top", 1, "block"),
        ("bad.example", 1, "block"),
        ("bad.example", 1, "block"),
        ("http://" + "a." * 20_000 + "bad.example" + "/x" * 20_000, 1, "block"),
        ("http://[::1]:80/x", 1, "block"),
        ("http://bad.example@good.example/bad.example?bad.example", 1, "unlisted"),
        ("http://bad.example", None, "unknown"),
        ("/only/a/path", 1, "unknown"),
        ("", 1, "unknown"),
        (None, 1, "unknown"),
    ]
    entries_df = make_entries_df(
        spark,
        [("spam", pattern, "block", 0, None) for pattern in ("bad.example", "[::1]")],
    )
    captures_df = make_captures_df(spark, [case[:2] for case in cases])
    assert_rows(
        classify_captures(captures_df, entries_df).select("url", "verdict"),
        [(url, verdict) for url, _, verdict in cases],
    )
    unblocked_rows = [
        (url, hour(time), *CONFLICTING_COLUMNS)
        for url, time, verdict in cases
        if verdict != "block"
    ]
    assert_rows(drop_blocked(captures_df, entries_df), unblocked_rows)


def test_handles_empty_tables(spark):
    classified_df = classify_captures(
        make_captures_df(spark, [("a.example", 0)]), make_entries_df(spark, [])
    )
    assert_rows(classified_df.select("verdict"), [("unlisted",)])
    assert_rows(
        classify_captures(
            make_captures_df(spark, []),
            make_entries_df(spark, [("spam", "a.example", "block", 0, None)]),
        ),
        [],
    )
