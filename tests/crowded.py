"""Synthetic tables with a high density of edge cases.

Values are sampled from short lists, and timestamps from a coarse grid with one microsecond of jitter, so ties
and gaps of exactly one, five or ten minutes are common. One hot key (caller and object) accounts for a third
of the records. The URI signatures and malformed documents are fake test data.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.builders import at, log_line, log_path, record, save, uri

ACCOUNTS = ("lake", "lake", "Lake", "vault")
CALLERS = (
    *(f"10.0.0.{host}:{port}" for host in range(5) for port in (1, 2)),
    "[2001:db8::7]:80",
    "10.0.0.1",
    None,
)
PATHS = (
    *(f"/data/set{folder}/{name}" for folder in range(5) for name in "ab"),
    *("/data/top", "/data//x/y", "/data/münzen/ü", "/data/set1/deep/er/", "/"),
)
OPERATIONS = {
    "read": ("ReadFile", "ReadFile", "GetBlob", "GetPathStatus", "readfile", None),
    "write": (
        "CreatePathFile",
        "AppendFile",
        "AppendFile",
        "FlushFile",
        "PutBlob",
        "AppendFile ",
    ),
    "delete": ("DeleteFile", "DeleteBlob", "DeleteDirectory"),
}
RANGES = (
    *(f"bytes={block * 100}-{block * 100 + 99}" for block in (0, 0, 1, 1, 2, 2)),
    *(
        "bytes=0-4194303",
        "bytes=4194304-20000000",
        "bytes=50-149,0-1",
        "bytes=9000000-99999999999",
    ),
    *(
        "bytes=5-",
        "bytes=9-3",
        "bytes=0-1000000000000000",
        "bytes=0-99999999999999999999",
        "",
        None,
    ),
)
EDGE_CASE_LINES = (
    *(
        "",
        " \t",
        "not json",
        "[1]",
        "null",
        "{}",
        '{"time":"2025-01-01T00:00:00Z","uri":"cut',
        '{"a":1}{"a":2}',
    ),
    *(
        '{"properties":"flat","statusCode":200}',
        '{"new":{"list":[],"flag":true,"none":null}}',
        "{'uri':'quoted'}",
    ),
    *('{"uri":"u"},"more":1', '{"uri":"u"},null'),
)
INVALID_LISTINGS = (
    None,
    '{"error":{"code":"Denied"}}',
    '{"value":[{"name":"lake"},',
    '{"value":[]}',
)


def write_dense_tables(data_dir: Path) -> None:
    """Generate all input tables and write them to ``data_dir``."""
    rng = Random(7)
    records = [_random_record(rng) for _ in range(2500)] + list(_chain_records())
    duplicates = [
        {**row, "arrived_at": row["arrived_at"] + timedelta(days=rng.choice((0, 3)))}
        for row in records[::9]
    ]
    tables = {
        "access_records": records + duplicates,
        "log_lines": [_random_log_line(rng, line_number) for line_number in range(600)],
        "stored_objects": [
            _random_stored_object(rng, account, path)
            for account in sorted(set(ACCOUNTS))
            for path in _stored_object_paths()
        ],
        "operation_prices": [
            ("ReadFile", at(days=-9), "read", Decimal("0.006"), Decimal("0.01")),
            ("ReadFile", at(days=7), "read", Decimal("0.007"), Decimal("0.02")),
            ("AppendFile", at(days=1), "write", Decimal("0.05"), Decimal("0")),
        ],
        "tier_prices": [
            ("Hot", Decimal("0.02")),
            ("Cool", Decimal("0.01")),
            ("Archive", Decimal("0.002")),
        ],
        "caller_labels": [
            ("10.0.0.1", "etl", date(2024, 12, 20)),
            ("10.0.0.2", None, date(2024, 12, 20)),
        ],
        **_control_plane_tables(rng),
    }
    for name, rows in tables.items():
        save(data_dir, name, rows)


def _random_record(rng: Random) -> dict:
    choice = rng.choice
    time = at(
        days=choice((0, 1, 7, 7, 14)),
        seconds=30 * rng.randint(-40, 40),
        microseconds=choice((-1, 0, 0, 0, 1)),
    )
    arrival_lag = timedelta(
        minutes=choice((-1, 0, 1, 1, 4, 15, 120, 4000)), microseconds=choice((0, 0, 1))
    )
    category = choice(("read", "read", "read", "write", "write", "delete"))
    query = choice(
        ("", "?x=/a/b", "?sp=r&sig=made-up&policy=p1", "?sig=made-up", "?xsig=1")
    )
    hot_key = {"account": "lake", "caller_ip_address": CALLERS[0], "uri": uri(PATHS[0])}
    random_key = {
        "account": choice(ACCOUNTS),
        "caller_ip_address": choice(CALLERS),
        "uri": choice(
            (*(uri(path) + query for path in PATHS), uri(""), "no uri", None)
        ),
    }
    return record(
        time if rng.random() < 0.97 else None,
        **choice((hot_key, random_key, random_key)),
        arrived_at=time + arrival_lag,
        category=category,
        share_name=choice(("acme", "Acme-Énergie")),
        correlation_id=choice(
            (*(f"id-{rng.randrange(2000)}" for _ in range(9)), "hot-id", None)
        ),
        operation_name=choice(OPERATIONS[category]),
        operation_version=choice(
            ("2023-11-03", "2019-12-12", "2018-11-09", "2018", None)
        ),
        status_code=choice(
            (404, 404, 404, 200)
            if time.day == 17
            else (200, 200, 200, 206, 304, 412, 500, 503, None)
        ),
        status_text=choice(("Success", None)),
        protocol=choice(("HTTPS", "HTTPS", "HTTP", "http", None)),
        duration_ms=choice((0, -3, 1, 7, 30_000, 60_000, 90_000_000, None)),
        server_latency_ms=choice((0, -1, 5, 9, None)),
        client_request_id=choice(
            (*(f"call-{n}" for n in range(8)), "", "0000-00", None)
        ),
        conditions_used=choice(
            (
                "If-Match=a",
                " if-match =b;If-Match=c;;=x",
                "If-None-Match=*;Bare",
                "",
                None,
            )
        ),
        download_range=choice(RANGES),
        etag=choice(("v1", "v1", "v2", None)),
        request_body_size=choice((0, 10, 5_000_000, None)),
        response_body_size=choice((0, 100, 2**27, None)),
        user_agent_header=choice(
            ("kit/1.0 (x64)", "  KIT/2/b", "Émile/", "/3", " ", None)
        ),
    )


def _chain_records():
    """Yield read/write pairs for 12 callers: ten form a lineage chain, and two form a cycle with no upstream source."""
    for step, (source, sink) in enumerate(
        [*((n, n + 1) for n in range(10)), (20, 21), (21, 20)]
    ):
        caller = {"caller_ip_address": f"10.1.0.{step}", "account": "chain"}
        yield record(at(hours=step), uri=uri(f"/c/{source}/x"), **caller)
        yield record(
            at(hours=step, minutes=10),
            uri=uri(f"/c/{sink}/x"),
            operation_name="PutBlob",
            **caller,
        )


def _stored_object_paths() -> list[str]:
    return [
        *PATHS[::2],
        *(f"/data/set{index % 3}/unused{index}" for index in range(12)),
        "/unused",
    ]


def _random_stored_object(rng: Random, account: str, path: str) -> tuple:
    size = rng.choice((0, 7, 2**22 - 1, 2**22, 2**33))
    tier = rng.choice(("Hot", "Hot", "hot", "Cool", None))
    return path, account, size, tier, at(days=rng.choice((-60, -30, -16, 0)))


def _random_log_line(rng: Random, line_number: int) -> tuple:
    choice = rng.choice
    hours = ("2024-12-31T11", "2024-12-31T13", "2025-01-01T10", "2025-01-01T12")
    share = choice(("quillmere-retail", "quillmere-retail", "Acme Énergie+1"))
    path = log_path(choice(hours), choice(("read", "write", "delete")), share)
    time = f"{choice(hours)}:{choice(('00:00Z', '15:00Z', '29:59.9999999Z', '30:00Z', '30:00.5+02:00', '61:00Z'))}"
    mixed_type_values = (7, 7, 7, 503, "42", "Unknown", 1.5, -2, "-2", None, True)
    line = log_line(
        choice((f"id-{line_number}", f"id-{line_number % 9}", None)),
        choice((time, time, time, time, None)),
        durationMs=line_number,
        statusCode=choice(mixed_type_values),
        operationName=choice(OPERATIONS["write"]),
        properties={
            "responseBodySize": choice(mixed_type_values),
            "downloadRange": choice(RANGES),
            "conditionsUsed": "If-Match=a",
        },
    )
    invalid_path = choice(
        (
            path.replace("/logs/", "/other/"),
            path.replace("/m=00/", "/m=00/extra/"),
            f"{share}/readme.txt",
        )
    )
    appended_at = at(days=15, hours=choice((12, 14, 24, 36)))
    return (
        path if rng.random() < 0.95 else invalid_path,
        line_number,
        appended_at,
        line if rng.random() < 0.9 else choice(EDGE_CASE_LINES),
    )


def _control_plane_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    senders = ("Acme Ltd", "acme-ltd", "Acme  Ltd", "ÉNERGIE", "", None)
    catalogs = [f"c{n}" for n in range(12)]
    group_paths = (
        "resourceGroups/g/providers/p",
        "resourcegroups/g/providers/p",
        "resourceGroups/g/providers/providers/p",
    )

    def make_listing(make_entry) -> str | None:
        valid_json = json.dumps(
            {"value": [make_entry() for _ in range(rng.randint(1, 5))]}
        )
        return valid_json if rng.random() < 0.8 else choice(INVALID_LISTINGS)

    def make_account() -> dict:
        return {
            "name": choice(("lake", "Lake", "idle", None)),
            "id": choice((f"/s/{choice(group_paths)}", None)),
            "location": "n",
        }

    def make_invitation() -> dict:
        return {
            "name": f"i{rng.randrange(4)}",
            "properties": {"senderTenantName": choice(senders), "location": "n"},
        }

    def make_request(request_id: int) -> tuple:
        tenant = choice(("t0", "t0", "t1", "t1", "", None))
        name = choice(("lake", "lake", "Lake", "idle", "lake ", ""))
        return request_id, tenant, choice((*catalogs, "unknown", None)), name

    return {
        "account_listings": [
            (f"sub-{n}", f"t{n % 2}", n // 2, make_listing(make_account))
            for n in range(12)
        ],
        "catalog_listings": [
            (
                name,
                make_listing(lambda: choice(({"name": "root"}, {"name": "top"}, {}))),
                make_listing(make_invitation),
            )
            for name in catalogs
        ],
        "send_requests": [
            (
                *make_request(n),
                choice(("a@mail.example", "", None)),
                choice((True, False)),
            )
            for n in range(200)
        ],
        "receive_requests": [
            (*make_request(n), choice((*senders, "nobody"))) for n in range(200)
        ],
    }
