"""Builders for small test logs. All names, addresses and IDs are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storetrail.sources.tables import SCHEMAS, as_requests

START = datetime(2024, 12, 16)


def at(**offset: float) -> datetime:
    """Return the UTC timestamp ``START`` plus an offset given as ``timedelta`` arguments."""
    return START + timedelta(**offset)


def arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from a schema and rows as accepted by ``arrow_table``."""
    return spark.createDataFrame(arrow_table(schema, rows))


def save(
    data_dir: Path | str,
    name: str,
    rows: Sequence[Mapping | Sequence],
    num_files: int = 3,
) -> None:
    """Write an input table as multiple Parquet files so that multiple tasks read it."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True)
    for index in range(num_files):
        pq.write_table(
            arrow_table(name, rows[index::num_files]), table_dir / f"{index}.parquet"
        )


def record(time: datetime | None = START, **overrides: object) -> dict:
    """Build an access record, by default a successful download. Override nested properties by unqualified name."""
    properties = {
        "client_request_id": "call-1",
        "conditions_used": None,
        "download_range": None,
        "etag": "v1",
        "request_body_size": None,
        "response_body_size": 100,
        "server_latency_ms": 5,
        "user_agent_header": "kit/1.0",
    }
    defaults = {
        "correlation_id": "id-1",
        "share_name": "acme",
        "account": "lake",
        "category": "read",
        "arrived_at": (time or START) + timedelta(minutes=1),
        "request_time": time,
        "caller_ip_address": "10.0.0.1:4000",
        "duration_ms": 10,
        "operation_name": "ReadFile",
        "operation_version": "2023-11-03",
        "protocol": "HTTPS",
        "status_code": 200,
        "status_text": "Success",
        "uri": uri("/data/sales/a.csv"),
    }
    assert set(overrides) <= {*defaults, *properties}
    properties.update(
        (name, overrides.pop(name)) for name in list(overrides) if name in properties
    )
    return {**defaults, **overrides, "properties": properties}


def requests(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Convert access records to the requests DataFrame that reports take as input."""
    return as_requests(make_df(spark, "access_records", records))


def uri(path: str) -> str:
    """Return the storage URI for an object path."""
    return f"https://lake.storage.example{path}"


def log_path(
    hour: str = "2025-01-01T10",
    category: str = "read",
    share: str = "acme",
    account: str = "lake",
) -> str:
    """Return a relative log file path, starting with the share name."""
    return (
        f"{share}/logs/{category}/subscriptions/sub-1/resourceGroups/group-1/providers/Cloud.Storage"
        f"/storageAccounts/{account}/blobServices/default"
        f"/y={hour[:4]}/m={hour[5:7]}/d={hour[8:10]}/h={hour[11:13]}/m=00/PT1H.json"
    )


def log_line(
    request_id: str | None, time: str | None = "2025-01-01T10:00:00Z", **fields: object
) -> str:
    """Build a raw JSON log line."""
    return json.dumps(
        {
            "time": time,
            "correlationId": request_id,
            "operationName": "ReadFile",
            **fields,
        }
    )


def append_lines(
    root: str, lines_by_path: Mapping[str, Sequence[str]], end: str = "\n"
) -> None:
    """Append lines to raw log files under ``root``, creating any missing files."""
    for path, lines in lines_by_path.items():
        file = Path(root, path)
        file.parent.mkdir(parents=True, exist_ok=True)
        with file.open("a", encoding="utf-8", newline="") as stream:
            stream.write("\n".join(lines) + end)


def data_files_by_partition(location: str) -> dict[str, list[Path]]:
    """Return a table's data files grouped by partition path."""
    root = Path(location.removeprefix("file:"))
    files = {}
    for file in sorted(root.glob("*=*/**/part-*")):
        files.setdefault(str(file.parent.relative_to(root)), []).append(file)
    return files


def in_time_order(file: Path) -> bool:
    """Return whether a Parquet file is sorted by timestamp, ignoring nulls."""
    timestamps = (
        pq.ParquetFile(file).read(["timestamp"]).column(0).drop_null().to_pylist()
    )
    return timestamps == sorted(timestamps)


@contextmanager
def stopped_at(owner: type, method: str) -> Iterator[None]:
    """Simulate an application crash at ``method`` and assert that the block triggers it."""
    with mock.patch.object(
        owner, method, side_effect=InterruptedError("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
