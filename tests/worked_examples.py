"""Small test cases for each report, covering ties, nulls and boundary values, with hand-computed results.

Each example is named after its plan. It returns the input tables, the columns to compare and the expected rows.
Addresses, signatures and malformed lines are synthetic.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256
from typing import NamedTuple

from storetrail.functions.numbers import GIB, MIB
from tests.builders import START, at, log_line, log_path, record, uri

DAY = START.date()
TIERS = [
    ("Hot", Decimal("0.5")),
    ("Cool", Decimal("0.25")),
    ("Archive", Decimal("0.1")),
]
PRICES = [
    ("ReadFile", at(hours=1), "old", Decimal(10_000), Decimal(2)),
    ("ReadFile", at(hours=2), "new", Decimal(30_000), Decimal(0)),
]


class Example(NamedTuple):
    tables: dict[str, list]
    columns: str
    rows: list[tuple]


EXAMPLES: dict[str, Example] = {}


def example(build):
    """Register the example returned by ``build``. A list input is treated as the ``access_records`` table."""
    tables, columns, rows = build()
    tables_by_name = tables if isinstance(tables, dict) else {"access_records": tables}
    EXAMPLES[build.__name__] = Example(tables_by_name, columns, rows)
    return build


def at_second(seconds: float) -> datetime:
    return at(seconds=seconds)


def make_request(
    second=0, op="ReadFile", path="/c/d/f", by="a:1", status=200, size=100, **fields
) -> dict:
    """Build an access record timestamped ``second`` seconds after ``START``."""
    base_fields = {
        "operation_name": op,
        "caller_ip_address": by,
        "status_code": status,
        "response_body_size": size,
    }
    return record(
        None if second is None else at_second(second),
        uri=path and uri(path),
        **base_fields,
        **fields,
    )


def write(second, op, request_bytes=None, **fields) -> dict:
    return make_request(
        second, op, category="write", request_body_size=request_bytes, **fields
    )


def make_range_read(first_byte, last_byte, second=0, **fields) -> dict:
    return make_request(
        second, download_range=f"bytes={first_byte}-{last_byte}", **fields
    )


def make_stored_object(path, size=GIB, tier="Hot", age_days=100) -> tuple:
    return path, "lake", size, tier, at(days=-age_days)


def make_account_listing(subscription, position, *entries) -> tuple:
    return subscription, "tenant", position, json.dumps({"value": entries})


@example
def time_ordered_log():
    rows = [make_request(1, correlation_id=name) for name in ("a", "B", None, "a")] + [
        make_request(None, correlation_id="z")
    ]
    return (
        rows,
        "row_position correlation_id",
        [(1, "z"), (2, None), (3, "B"), (4, "a"), (5, "a")],
    )


@example
def hourly_traffic_profile():
    rows = [
        make_request(3599.999999, duration_ms=n, status=380 + n) for n in range(1, 21)
    ]
    rows += [write(3600, None, duration_ms=None, status=None), make_request(None)]
    expected = [
        (START, 20, 1, 0.05, 2000, 10, 19, 20),
        (at(hours=1), 1, 0, 0.0, 0, None, None, None),
    ]
    expected += [(None, 1, 0, 0.0, 100, 10, 10, 10)]
    return (
        rows,
        "hour_start requests failed error_share read_bytes p50_ms p95_ms p99_ms",
        expected,
    )


@example
def traffic_rollup():
    rows = [
        make_request(),
        make_request(None, by="a:2"),
        write(0, "PutBlob", 7, by=None, account="vault"),
    ]
    expected = [("day", "lake", DAY, 1, 1, 100, 0), ("day", "lake", None, 1, 1, 100, 0)]
    expected += [
        ("day", "vault", DAY, 1, 0, 0, 7),
        ("account", "vault", None, 1, 0, 0, 7),
    ]
    expected += [("account", "lake", None, 2, 1, 200, 0)]
    expected += [(level, None, None, 3, 1, 200, 7) for level in ("share", "total")]
    return (
        rows,
        "rollup_level account request_date requests callers read_bytes written_bytes",
        expected,
    )


@example
def weekly_load_pattern():
    rows = [
        make_request(),
        make_request(7 * 86_400),
        write(0, "PutBlob"),
        make_request(-1, category="delete"),
        make_request(None),
    ]
    active_hours = {(1, 0): (2, 1, 0, 0.75), (7, 23): (0, 0, 1, 0.25)}
    expected = [
        (day, hour, *active_hours.get((day, hour), (0, 0, 0, 0.0)))
        for day in range(1, 8)
        for hour in range(24)
    ]
    return rows, "iso_weekday hour_of_day reads writes deletes load_share", expected


@example
def week_over_week_change():
    week = 7 * 86_400
    rows = [
        make_request(0),
        make_request(week - 1, by="lost"),
        make_request(week),
        make_request(week, by="new"),
        make_request(week, by=None),
    ]
    rows += [
        make_request(week, None),
        make_request(-1),
        make_request(2 * week),
        make_request(None),
    ]
    columns = (
        "operation_name requests_before requests_after growth new_callers lost_callers"
    )
    return rows, columns, [("ReadFile", 2, 3, 0.5, 1, 1), (None, 0, 1, None, 1, 0)]


@example
def top_callers():
    rows = [make_request(op=op, by="z") for op in ("b", "a", None, None)] + [
        write(0, None, by=caller) for caller in "abcdefghijkl"
    ]
    expected = [(1, "z", 0.25, 400, "a")] + [
        (rank, caller, 1 / 16, 0, None) for rank, caller in enumerate("abcdefghi", 2)
    ]
    return (
        [*rows, make_request(by=None)],
        "caller_rank caller_host request_share read_bytes main_operation",
        expected,
    )


@example
def top_objects():
    rows = [
        make_request(path="/b?x", size=5),
        make_request(op="GetBlob", path="/b", size=None, by=None),
        make_request(path="/B", size=5),
    ]
    rows += [
        make_request(status=304),
        make_request(op="readfile"),
        make_request(path=None),
    ]
    return (
        rows,
        "object_rank object_path reads read_bytes callers",
        [(1, "/B", 1, 5, 1), (2, "/b", 2, 5, 1)],
    )


@example
def client_software_mix():
    rows = [
        make_request(user_agent_header=agent, status=400)
        for agent in ("  Kit/1/B x", "kit/1/B", "kit/", "")
    ]
    rows += [make_request(user_agent_header=None, by=None)]
    expected = [
        ("kit", "1/B", 2, 2, 1, 0.4),
        ("kit", None, 1, 1, 1, 0.2),
        (None, None, 2, 1, 1, 0.4),
    ]
    return (
        rows,
        "product product_version requests failed callers request_share",
        expected,
    )


@example
def directory_traffic():
    rows = [
        make_request(path="/a//f?to=/x/"),
        make_request(path="/a//f"),
        write(0, "PutBlob", path="/a/"),
        make_request(path=None),
    ]
    expected = [
        ("/", 0, 2, 1, 2, 200),
        ("/a/", 1, 2, 1, 2, 200),
        ("/a//", 2, 2, 0, 1, 200),
    ]
    return rows, "directory_path depth reads writes objects read_bytes", expected


@example
def caller_sessions():
    rows = [
        make_request(-300),
        make_request(300, by="a:2"),
        make_request(300, status=400),
        make_request(900.000001),
        make_request(None),
        make_request(600, by=None),
    ]
    expected = [
        (at_second(-300), at_second(300), 3, 1),
        (at_second(900.000001), at_second(900.000001), 1, 0),
    ]
    return rows, "started_at ended_at requests failed", expected


@example
def operation_transitions():
    steps = [
        (0, "B"),
        (0, "A"),
        (0, "A"),
        (30, None),
        (60, "A"),
        (61, "A"),
        (121.000001, "B"),
    ]
    expected = [("A", "B", 1, 0.5), ("A", "A", 1, 0.5), ("B", "A", 1, 1.0)]
    return (
        [make_request(*step) for step in steps],
        "from_operation to_operation transitions probability",
        expected,
    )


@example
def rolling_working_set():
    rows = [
        make_request(-1, path="/old"),
        make_request(0, path="/old"),
        make_request(0),
        make_request(0),
        make_request(86_400),
        make_request(path="/x", status=404),
    ]
    counts = [(2, 2, 1), (1, 2, 0), *[(0, 2, 0)] * 5, (0, 1, 0), *[(0, 0, 0)] * 6]
    expected = [(DAY + timedelta(day), *row) for day, row in enumerate(counts)]
    return rows, "request_date objects_1d objects_7d new_objects", expected


@example
def range_size_histogram():
    rows = [
        make_range_read(5, 5),
        make_range_read(0, 3, status=416),
        make_range_read(0, 6),
        make_range_read(0, 7),
        make_range_read(2, 1),
        make_range_read(0, 10**15),
        make_range_read(1, ""),
    ]
    expected = [
        (1, 1, 1, 0.25),
        (4, 2, 11, 0.75),
        (8, 1, 8, 1.0),
        (None, 3, None, None),
    ]
    rows += [make_request(), make_range_read(0, 0, category="write")]
    return rows, "bucket_bytes requests requested_bytes cumulative_share", expected


@example
def contiguous_read_runs():
    rows = [
        make_range_read(10, 19),
        make_range_read(0, 9),
        make_range_read(0, 9),
        make_range_read(20, 29, 90_000),
        make_range_read(31, 39, 90_001),
        make_range_read(0, 1, 5, status=500),
    ]
    expected = [(1, at_second(90_000), 0, 29, 3), (2, at_second(90_001), 31, 39, 1)]
    return rows, "run_no ended_at first_byte last_byte reads", expected


@example
def read_amplification():
    rows = [
        make_range_read(0, 9),
        make_range_read(0, 9, None),
        make_range_read(2, 6),
        make_range_read(10, 14),
        make_range_read(20, 24),
        make_range_read(0, 0, etag=None),
        make_range_read(9, 0),
    ]
    expected = [("v1", 5, 35, 20, 1.75), (None, 1, 1, 1, 1.0)]
    return rows, "etag reads requested_bytes distinct_bytes amplification", expected


@example
def repeated_reads():
    rows = [
        make_request(0),
        make_request(300, size=7),
        make_request(300, size=9),
        make_request(600.000001),
        make_request(1, etag="v2"),
        make_request(2, etag=None),
    ]
    return (
        [*rows, make_request(3, by="b")],
        "caller_host reads repeats repeat_bytes",
        [("a", 4, 1, 9), ("b", 1, 0, 0)],
    )


@example
def cache_hit_curve():
    concurrent_reads = [
        make_request(by=caller, correlation_id=caller) for caller in "abcde"
    ]
    rows = [
        *concurrent_reads,
        {**concurrent_reads[0], "arrived_at": at(days=1)},
        make_request(300),
        make_request(1200.000001),
        make_request(1, etag=None),
    ]
    hits_by_ttl = {1: 4, 5: 5, 15: 5, 60: 6, 360: 6, 1440: 6}
    return (
        rows,
        "keep_minutes reads hits hit_bytes",
        [
            (ttl_minutes, 7, count, 100 * count)
            for ttl_minutes, count in hits_by_ttl.items()
        ],
    )


@example
def signed_url_usage():
    policy_path = "/f?sp=r&sig=made-up&policy=p"
    ad_hoc_path = "/f?sig=other"
    rows = [
        make_request(path=policy_path),
        make_request(path=policy_path, protocol="http"),
        make_request(path=policy_path, by="b", status=403),
    ]
    rows += [
        make_request(path=ad_hoc_path, by=None),
        make_request(path="/f?nosig=x"),
        make_request(path="/sig=x"),
    ]
    policy_sig_hash, ad_hoc_sig_hash = (
        sha256(signature).hexdigest() for signature in (b"made-up", b"other")
    )
    expected = [
        ("p", "r", policy_sig_hash, "a", 2, 1, 0),
        ("p", "r", policy_sig_hash, "b", 1, 0, 1),
    ]
    expected += [(None, None, ad_hoc_sig_hash, None, 1, 0, 0)]
    return (
        rows,
        "policy permissions signature_sha256 caller_host requests unencrypted denied",
        expected,
    )


@example
def conditional_request_outcomes():
    status_by_conditions = {
        "If-Match=a=b; if-match ;=x;": 412,
        "IF-MATCH=c;Since": 304,
        "since=1": 299,
        "": 200,
    }
    rows = [
        make_request(conditions_used=conditions, status=status)
        for conditions, status in status_by_conditions.items()
    ]
    rows += [make_request(conditions_used="since", category="delete")]
    expected = [("if-match", 2, 0, 1, 1), ("since", 2, 1, 1, 0)]
    return rows, "condition_name requests succeeded not_modified rejected", expected


@example
def upload_cycles():
    rows = [
        write(-1, "AppendFile", 9),
        write(0, "AppendFile", 1),
        write(0, "FlushFile"),
        write(0, "CreatePathFile"),
    ]
    rows += [
        *[write(5, "CreatePathFile"), write(7, "AppendFile", 2)] * 2,
        write(6, "FlushFile"),
    ]
    rows += [write(8, "FlushFile", status=500), write(9, "CreatePathFile")]
    expected = [
        (START, 1, 1, 1, START, False),
        (at_second(5), 2, 1, 4, at_second(6), True),
        (at_second(9), 0, 0, 0, None, False),
    ]
    return (
        rows,
        "created_at appends flushes appended_bytes last_flush_at unflushed",
        expected,
    )


@example
def object_lifetimes():
    rows = [write(second, "PutBlob") for second in (0, 1, 2, 9)] + [
        make_request(s, "DeleteFile") for s in (-1, 0, 3.9, 3.9, 4)
    ]
    expected = [
        (START, START, 0),
        (at_second(1), at_second(3.9), 2),
        (at_second(9), None, None),
    ]
    return rows, "created_at deleted_at lifetime_seconds", expected


@example
def data_age_at_read():
    rows = [
        make_request(-1),
        make_request(0),
        write(10, "PutBlob"),
        make_request(10, size=None),
        make_request(3610),
        make_request(path="/new"),
    ]
    expected = [
        ("under_30d", 1, 100),
        ("older", 1, 100),
        ("under_1h", 1, 0),
        ("under_1d", 1, 100),
        ("unknown", 1, 100),
    ]
    tables = {
        "access_records": rows,
        "stored_objects": [make_stored_object("/c/d/f", age_days=30)],
    }
    return tables, "age_band reads read_bytes", expected


@example
def overlapping_writes():
    intervals = [
        ("b", 0, 1),
        ("b", 0, 4),
        ("a", 0, 1),
        ("a", 3, 1),
        ("c", 4, 1),
        ("c", 4.5, 1),
        ("d", 1, 0),
    ]
    rows = [
        write(start, "PutBlob", by=caller, duration_ms=1000 * duration_seconds)
        for caller, start, duration_seconds in intervals
    ]
    return rows, "caller_a caller_b clashes first_clash_at", [("a", "b", 2, START)]


@example
def missing_path_polling():
    miss_seconds = [0, 1, 2, 3, 4, 5, 6, 7, 8, 8, 10, 11, 12, 13, 90_000]
    rows = [
        *(make_request(second, status=404) for second in miss_seconds),
        make_request(4),
        make_request(9),
        make_request(12.5, status=500),
    ]
    expected = [
        (START, at_second(4), 5, at_second(4)),
        (at_second(10), at_second(90_000), 5, None),
    ]
    return rows, "first_miss_at last_miss_at misses found_at", expected


@example
def error_breakdown():
    rows = [
        make_request(1, None, status=400),
        make_request(2, None, status=400, by="a:2"),
        make_request(0, None, status=399),
    ]
    rows += [make_request(None, None, status=None, by=None)]
    expected = [
        (400, 2, 0.5, 1, at_second(1), at_second(2)),
        (None, 1, 0.25, 0, None, None),
    ]
    return (
        rows,
        "status_code requests operation_share callers first_seen last_seen",
        expected,
    )


@example
def throttling_episodes():
    rows = [
        make_request(0, status=503, by="b"),
        make_request(119, status=503, by=None),
        make_request(60),
        make_request(120, by="b"),
    ]
    rows += [make_request(180, status=503, by=None), make_request(None, status=503)]
    expected = [
        (START, at_second(120), 3, 2, "a"),
        (at_second(180), at_second(240), 1, 1, None),
    ]
    return rows, "started_at ended_at requests throttled top_caller", expected


@example
def retry_chains():
    attempts = [
        ("healed", "1", 0, 503),
        ("healed", "2", 1, 304),
        ("tied", "1", 1, 200),
        ("tied", "2", 1, 500),
    ]
    attempts += [
        ("lost", "1", 0, 200),
        ("lost", "2", 1, None),
        ("copy", "1", 0, 500),
        ("copy", "1", 1, 500),
    ]
    attempts += [("0-0", "1", 0, 500), ("0-0", "2", 1, 200)]
    rows = [
        make_request(
            second,
            client_request_id=request_id,
            correlation_id=attempt_id,
            status=status,
        )
        for request_id, attempt_id, second, status in attempts
    ]
    expected = [
        ("healed", 2, 304, True),
        ("tied", 2, 500, False),
        ("lost", 2, None, False),
    ]
    return rows, "client_request_id attempts final_status recovered", expected


@example
def peak_request_rate():
    rows = [make_request(second) for second in (-0.5, 0, 0, 1, 59.5, 200, None)]
    expected = [
        (date(2024, 12, 15), 1, 1, 1, at_second(-0.5)),
        (DAY, 5, 3, 4, at_second(1)),
    ]
    return (
        rows,
        "request_date requests peak_per_second peak_per_minute peak_minute_end",
        expected,
    )


@example
def peak_concurrency():
    intervals = [(-1, 9000), (1, 1000), (2, 1000), (2, 0), (2, None), (20, 1), (20, 1)]
    rows = [
        make_request(second, duration_ms=duration_ms)
        for second, duration_ms in intervals
    ]
    return (
        rows,
        "request_date peak_in_flight peak_at",
        [(date(2024, 12, 15), 1, at_second(-1)), (DAY, 2, at_second(1))],
    )


@example
def caller_network_overhead():
    latencies = [
        ("a", 10, 1),
        ("a", 10, 8),
        ("a", 5, 6),
        ("a", 5, None),
        ("a", 5, -1),
        ("b", 0, 0),
    ]
    rows = [
        make_request(by=caller, duration_ms=total_ms, server_latency_ms=server_ms)
        for caller, total_ms, server_ms in latencies
    ]
    columns = "caller_host requests median_server_ms median_network_ms network_share"
    return rows, columns, [("a", 2, 1, 2, 0.55), ("b", 1, 0, 0, None)]


@example
def hourly_traffic_spikes():
    hourly_counts = {"above": [0, 10] * 36 + [21], "level": [0, 10] * 36 + [20]}
    hourly_counts |= {"few": [0] * 72 + [19], "early": [0] * 71 + [30]}
    rows = [
        make_request(3600 * hour, account=account)
        for account in hourly_counts
        for hour, count in enumerate(hourly_counts[account])
        for _ in range(count)
    ]
    return (
        rows,
        "account hour_start requests baseline_mean baseline_stddev",
        [("above", at(hours=72), 21, 5.0, 5.0)],
    )


@example
def outdated_clients():
    rows = [
        make_request(1, protocol="Http", user_agent_header="x"),
        make_request(1, operation_version="2019-12-11"),
    ]
    rows += [
        make_request(2, operation_version="2019-12-12"),
        make_request(None, by="b", protocol="HTTP"),
    ]
    rows += [
        make_request(by="c", operation_version="2018", protocol=None),
        make_request(by=None, protocol="HTTP"),
    ]
    expected = [("a", 3, 1, 1, at_second(1), "x"), ("b", 1, 1, 0, None, None)]
    return (
        rows,
        "caller_host requests plain_requests old_requests last_seen last_agent",
        expected,
    )


@example
def transaction_cost():
    original = make_request(3600, size=GIB)
    rows = [
        original,
        {**original, "arrived_at": at(days=3)},
        {**original, "duration_ms": 11},
        make_request(7199, size=None),
    ]
    rows += [make_request(7200), make_request(3599), make_request(None)]
    expected = [(DAY, "old", 3, 3.0, 4.0), (DAY, "new", 1, 3.0, 0.0)]
    expected += [(day, "unpriced", 1, 0.0, 0.0) for day in (DAY, None)]
    tables = {"access_records": rows, "operation_prices": PRICES}
    return (
        tables,
        "request_date price_class requests request_cost transfer_cost",
        expected,
    )


@example
def caller_cost_ranking():
    rows = [
        make_request(7200, by=None),
        make_request(3600, by="b", size=GIB),
        make_request(0),
        make_request(0, share_name="free"),
    ]
    expected = [
        ("acme", "b", 3.0, 1, 0.5),
        ("acme", None, 3.0, 2, 1.0),
        ("acme", "a", 0.0, 3, 1.0),
    ]
    expected += [("free", "a", 0.0, 1, None)]
    tables = {"access_records": rows, "operation_prices": PRICES}
    return tables, "share_name caller_host cost cost_rank cumulative_share", expected


@example
def cold_data_savings():
    objects = [
        make_stored_object("/c/d/f"),
        make_stored_object("/c/d/missed", 2 * GIB),
        make_stored_object("/c/d/border", age_days=16),
    ]
    objects += [
        make_stored_object(f"/c/{tier}", tier=tier)
        for tier in ("hot", None, "Cool", "Archive")
    ]
    rows = [
        make_request(None, "GetPathStatus"),
        make_request(path="/c/d/missed", status=404),
    ]
    tables = {"access_records": rows, "stored_objects": objects, "tier_prices": TIERS}
    expected = [("/c/d", 3, 1, 2 * GIB, 0.5), (None, 4, 0, 0, 0.0)]
    return tables, "dataset objects cold_objects cold_bytes monthly_saving", expected


@example
def lifecycle_rule_savings():
    objects = [
        make_stored_object("/c/d/f", age_days=30),
        make_stored_object("/young", age_days=29.9),
        make_stored_object("/cheap", tier="Cool"),
    ]
    tables = {
        "access_records": [make_request(), make_request(status=500)],
        "stored_objects": objects,
        "tier_prices": TIERS,
    }
    return (
        tables,
        "after_days moved_objects monthly_saving affected_reads",
        [(7, 2, 0.5, 1), (30, 1, 0.25, 1)],
    )


@example
def reads_by_tier():
    objects = [
        make_stored_object("/c/d/f", 30),
        make_stored_object("/c/d/g", 20),
        make_stored_object("/c/d/empty", 0, None),
    ]
    tables = {
        "access_records": [
            make_request(),
            make_request(size=None),
            make_request(path="/c/d/unlisted"),
        ],
        "stored_objects": objects,
    }
    return (
        tables,
        "access_tier objects read_objects reads turnover",
        [("Hot", 2, 1, 2, 2.0), (None, 1, 0, 0, None)],
    )


@example
def written_never_read():
    rows = [
        *[write(0, "AppendFile", 5)] * 2,
        write(None, "AppendFile", 5),
        make_request(1),
        write(2, "FlushFile"),
    ]
    rows += [
        make_request(3, status=404),
        write(0, "PutBlob", 9, path="/tie"),
        make_request(0, "DeleteBlob", "/tie"),
    ]
    rows += [write(0, "AppendFile", 9, path="/c/open/f")]
    return (
        rows,
        "dataset written_objects unread_objects unread_bytes",
        [("/c/d", 1, 1, 10), (None, 1, 0, 0)],
    )


@example
def small_file_datasets():
    objects = [
        make_stored_object("/c/d/f", 4 * MIB - 1),
        make_stored_object("/c/d/g", 4 * MIB),
        make_stored_object("/c/loose", 0),
    ]
    rows = [
        make_request(),
        make_request(),
        make_request(path="/c/d/g"),
        make_request(path="/c/d/unlisted"),
        make_request(status=304),
    ]
    expected = [("/c/d", 2, 4 * MIB - 1, 1, 3, 2), (None, 1, 0, 1, 0, 0)]
    tables = {"access_records": rows, "stored_objects": objects}
    return (
        tables,
        "dataset objects median_bytes small_objects reads small_reads",
        expected,
    )


@example
def workload_groups():
    rows = [
        make_request(by=caller, path=f"/c/{dataset}/f")
        for caller, dataset in ("ay", "by", "bx", "cz")
    ]
    rows += [
        make_request(path="/c/z/f", status=403),
        make_request(by="d", path="/c/loose"),
    ]
    expected = [(node, "lake/c/x", 2, 2) for node in ("a", "b", "lake/c/x", "lake/c/y")]
    expected += [(node, "lake/c/z", 1, 1) for node in ("c", "lake/c/z")]
    return rows, "node_name group_id group_callers group_datasets", expected


@example
def data_flow_depth():
    delay_by_edge = {
        "bm": 0,
        "am": 600,
        "mz": 1,
        "az": 600.000001,
        "bz": -1,
        "xy": 1,
        "yx": 1,
        "ss": 1,
    }
    rows = [
        make_request(100, by=edge, path=f"/c/{edge[0]}/f") for edge in delay_by_edge
    ]
    rows += [
        write(100 + delay, "PutBlob", by=edge, path=f"/c/{edge[1]}/f")
        for edge, delay in delay_by_edge.items()
    ]
    reachable = [("a", 0, 0, "a"), ("b", 0, 0, "b"), ("m", 2, 1, "a"), ("z", 1, 2, "a")]
    expected = [
        (f"lake/c/{dataset}", in_degree, depth, f"lake/c/{source}")
        for dataset, in_degree, depth, source in reachable
    ]
    return (
        rows,
        "dataset fed_by depth nearest_source",
        expected + [(f"lake/c/{dataset}", 1, None, None) for dataset in "xy"],
    )


@example
def datasets_read_together():
    baskets = [
        ("a", 86_399, "xyz"),
        ("a", 86_400, "xyzw"),
        ("b", 0, "xxy"),
        ("c", 0, "w"),
    ]
    rows = [
        make_request(second, by=caller, path=f"/c/{dataset}/f")
        for caller, second, datasets in baskets
        for dataset in datasets
    ]
    x, y, z = (f"lake/c/{dataset}" for dataset in "xyz")
    expected = [
        (x, y, None, 3, 0.75),
        (x, z, None, 2, 0.5),
        (y, z, None, 2, 0.5),
        (x, y, z, 2, 0.5),
    ]
    return rows, "dataset_a dataset_b dataset_c baskets basket_share", expected


@example
def delivery_health():
    rows = [
        make_request(arrived_at=at_second(900), share_name=share)
        for share in ("b", "a", "a")
    ]
    rows += [
        make_request(arrived_at=at_second(900.9), correlation_id=None, share_name="a")
    ]
    rows += [make_request(None, correlation_id=None, share_name="c")]
    expected = [("a", 3, 0, 1, 1, 900), ("b", 1, 0, 1, 0, 900), ("c", 1, 1, 0, 0, None)]
    return (
        rows,
        "share_name deliveries untimed redelivered late max_lag_seconds",
        expected,
    )


@example
def unknown_accounts():
    listings = [
        make_account_listing("s", 0, {"name": "lake"}, {}),
        ("cut", "tenant", 1, '{"value":[{"name":"vault"}]'),
    ]
    rows = [
        make_request(),
        make_request(None, account="Lake"),
        make_request(1, account="vault"),
        make_request(2, account="vault"),
    ]
    tables = {"access_records": rows, "account_listings": listings}
    return (
        tables,
        "account requests first_seen last_seen",
        [("Lake", 1, None, None), ("vault", 2, at_second(1), at_second(2))],
    )


@example
def traffic_by_location():
    entries = [
        {"name": "lake", "id": "/resourcegroups/g/providers", "location": location}
        for location in "xyz"
    ]
    listings = [
        make_account_listing("a", 1, entries[0]),
        make_account_listing("b", 0, entries[2], entries[1]),
    ]
    tables = {
        "access_records": [
            make_request(),
            make_request(),
            write(0, "PutBlob", account="vault"),
        ],
        "account_listings": listings,
    }
    expected = [("z", "b", "", 1, 2, 200), (None, None, None, 1, 1, 0)]
    return (
        tables,
        "location subscription_id resource_group accounts requests read_bytes",
        expected,
    )


def make_archive(*lines: tuple[str, str]) -> dict[str, list]:
    return {
        "log_lines": [
            (path, line_number, at_second(line_number), text)
            for line_number, (path, text) in enumerate(lines)
        ]
    }


@example
def log_file_catalog():
    tables = make_archive(
        (log_path(), "ü"),
        (log_path(), ""),
        (log_path("2025-02-30T00"), "x"),
        (log_path().upper(), "x"),
    )
    expected = [(True, "lake", datetime(2025, 1, 1, 10), 2, 4, at_second(1))]
    expected += [
        (True, "lake", None, 1, 2, at_second(2)),
        (False, None, None, 1, 2, at_second(3)),
    ]
    return (
        tables,
        "in_layout account folder_time line_count byte_count last_appended_at",
        expected,
    )


@example
def missing_log_hours():
    hours = ("2024-12-30T23", "2024-12-31T01", "2024-12-31T02", "2025-01-01T23")
    tables = make_archive(
        *((log_path(hour), "") for hour in hours),
        (log_path("2025-01-02T00", "write"), ""),
    )
    window_start = datetime(2024, 12, 31)
    expected = [
        ("read", window_start, 1),
        ("read", window_start.replace(hour=3), 44),
        ("write", window_start, 48),
    ]
    return tables, "category gap_start missing_hours", expected


@example
def file_closing_delays():
    append_times = [
        ("lake", 10, 59),
        ("lake", 11, 0),
        ("lake", 13, 30),
        ("vault", 9, 0),
    ]
    lines = [
        (log_path(account=account), n, datetime(2025, 1, 1, *time), "")
        for n, (account, *time) in enumerate(append_times)
    ]
    expected = [(0, 1, 2, 0.5), (1, 0, 1, 0.75), (3, 1, 1, 1.0)]
    return (
        {"log_lines": lines},
        "grace_hours files_completed lines seen_share",
        expected,
    )


@example
def raw_schema_report():
    early_path = log_path("2025-01-01T09")
    late_path = log_path("2025-01-01T10")
    lines = [
        (late_path, '{"a":1,"p":{"q":{"r":[]}}}'),
        (early_path, '{"a":1.5}'),
        (late_path, '{"a":"1","A":null}'),
        (late_path, "{}"),
    ]
    early_hour, late_hour = (datetime(2025, 1, 1, hour) for hour in (9, 10))
    fields_seen_once = [
        ("a", "string"),
        ("A", "null"),
        ("p", "object"),
        ("p.q", "object"),
    ]
    expected = [
        ("a", "number", 0.5, early_hour),
        *((*field, 0.25, late_hour) for field in fields_seen_once),
    ]
    tables = make_archive(*lines, (early_path, "[1]"), (early_path, '{"cut":'))
    return tables, "field_name json_type line_share first_folder_hour", expected


@example
def account_scorecard():
    def make_read_line(hour, last_byte, status):
        properties = {"downloadRange": f"bytes=0-{last_byte}", "responseBodySize": 5}
        return log_path(), log_line(
            "id", f"2025-01-01T{hour}:00:00Z", statusCode=status, properties=properties
        )

    uploads = (
        log_line("id", None, operationName=operation)
        for operation in ("AppendFile", "FlushFile")
    )
    writes = [(log_path(category="write"), text) for text in uploads]
    tables = make_archive(
        make_read_line(11, 65_534, 503),
        make_read_line(10, 65_535, 400),
        *writes,
        (log_path(account="vault"), "cut{"),
    )
    expected = [("lake", 10, 0.5, 0.5, 0.25, 0.5, 1.0, datetime(2025, 1, 1, 10))]
    expected += [("vault", 0, 1.0, 0.0, 0.0, None, None, None)]
    columns = "account read_bytes read_share failed_share throttled_share small_read_share appends_per_flush"
    return tables, f"{columns} busiest_hour", expected
