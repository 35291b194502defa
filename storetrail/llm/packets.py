"""Shuffle and group small integer records in Spark, packing many records into each row.

With one row per word, row overhead alone would be several times the size of the corpus. Instead, each task packs
its records into compressed packets, Spark groups the packets by route (the shuffle key), and each bucket in a route
is processed as a single array.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData

from storetrail.llm.arrays import run_bounds
from storetrail.session import shuffle_partitions

PACKET_SCHEMA = "route int, records binary"


@dataclass(frozen=True)
class Buckets:
    """Partitions records into ``count`` buckets. Records are the columns of an int64 matrix with one row per field.

    To keep packets large, no task splits its data more than ``fan_out`` ways. With more buckets than that, up to
    ``per_task`` buckets share a route and stay compressed in the destination task until processed. With more routes
    than ``fan_out``, records are shuffled in multiple stages, as in a radix sort.
    """

    count: int
    fan_out: int = 2048
    per_task: int = 16

    @classmethod
    def holding(cls, total_size: int, bucket_size: int) -> "Buckets":
        """Create enough buckets to hold an evenly distributed ``total_size`` with at most ``bucket_size`` in each."""
        return cls(max(1, math.ceil(total_size / bucket_size)))

    @property
    def per_route(self) -> int:
        """The number of consecutive buckets that share a route."""
        return min(self.per_task, math.ceil(self.count / self.fan_out))

    @property
    def routes(self) -> int:
        """The number of shuffle keys that Spark groups by."""
        return math.ceil(self.count / self.per_route)

    @property
    def spans(self) -> list[int]:
        """The width of the route range that each shuffle stage narrows a record's destination to."""
        spans = [1]
        while spans[0] * self.fan_out < self.routes:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def pack(self, keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Pack ``records`` into ``PACKET_SCHEMA`` rows. Records with equal unsigned ``keys`` go to the same bucket."""
        return self.bundle(
            np.vstack([(keys % self.count).astype(np.int64), records]), self.spans[0]
        )

    def bundle(self, bucketed_records: np.ndarray, span: int) -> pa.RecordBatch:
        """Build one packet per range of ``span`` routes, assigned to a route in that range. Field 0 is the bucket id."""
        routes, packets = [], []
        for range_id, packet, checksum in _encode_packets(
            bucketed_records, span * self.per_route
        ):
            routes.append(
                range_id * span + checksum % min(span, self.routes - range_id * span)
            )
            packets.append(packet)
        return pa.record_batch(
            {
                "route": pa.array(routes, pa.int32()),
                "records": pa.array(packets, pa.binary()),
            }
        )

    def portions(self, route_table: pa.Table) -> Iterator[tuple[bytes, ...]]:
        """Iterate over one route's packets in batches of roughly one bucket's size."""
        return batched(
            (packet.as_py() for packet in route_table["records"]),
            len(route_table) // self.per_route + 1,
        )

    def split(self, route_table: pa.Table) -> dict[int, list[bytes]]:
        """Split one route's packets by bucket after the final shuffle."""
        by_bucket = defaultdict(list)
        for batch in self.portions(route_table):
            if self.per_route == 1:
                by_bucket[route_table["route"][0].as_py()] += batch
            else:
                for bucket, packet, _ in _encode_packets(_decode_packets(batch), 1):
                    by_bucket[bucket].append(packet)
        return by_bucket


def apply_per_bucket(
    packets: DataFrame,
    buckets: Buckets,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per non-empty bucket with all of its records, in no particular order."""

    def process_route(route_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            func(unpack(bucket)) for bucket in buckets.split(route_table).values()
        )

    return shuffle_packets(packets, buckets).applyInArrow(process_route, schema)


def shuffle_packets(packets: DataFrame, buckets: Buckets) -> GroupedData:
    """Shuffle packets to their final routes and group them by route."""

    def make_router(span: int) -> Callable[[pa.Table], pa.Table]:
        return lambda route_table: pa.Table.from_batches(
            buckets.bundle(_decode_packets(batch), span)
            for batch in buckets.portions(route_table)
        )

    for span in buckets.spans[1:]:
        packets = group_by_route(packets).applyInArrow(make_router(span), PACKET_SCHEMA)
    return group_by_route(packets)


def group_by_route(df: DataFrame) -> GroupedData:
    """Group ``df`` by ``route``. Routes are assigned to partitions round-robin, which balances better than hashing."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), "route").groupBy(
        "route"
    )


def unpack(packets: Iterable[bytes]) -> np.ndarray:
    """Decode one or more packets into records, dropping the bucket id field."""
    return _decode_packets(packets)[1:]


def _encode_packets(
    bucketed_records: np.ndarray, width: int
) -> Iterator[tuple[int, bytes, int]]:
    """Yield the range id, encoded packet and record checksum for each range of ``width`` buckets.

    Bytes of equal significance are stored together, so near-constant byte planes compress well. The checksum is
    independent of record order, so it is stable across task retries.
    """
    range_ids = bucketed_records[0] // width
    order = np.argsort(range_ids.astype(np.uint16), kind="stable")
    bucketed_records = bucketed_records.take(order, axis=1)
    range_ids = range_ids[order]
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in run_bounds(range_ids):
        records = np.ascontiguousarray(bucketed_records[:, start:end], "<i8")
        byte_planes = np.ascontiguousarray(
            records.view(np.uint8).reshape(len(records), -1, 8).swapaxes(1, 2)
        )
        packet = bytes([len(records)]) + compressor.compress(byte_planes)
        yield int(range_ids[start]), packet, xxhash.xxh3_64_intdigest(
            records.sum().tobytes()
        )


def _decode_packets(packets: Iterable[bytes]) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    decompressed = (
        np.frombuffer(decompress(packet[1:]), np.uint8).reshape(packet[0], 8, -1)
        for packet in packets
    )
    return np.hstack(
        [
            np.ascontiguousarray(byte_planes.swapaxes(1, 2)).view("<i8")[:, :, 0]
            for byte_planes in decompressed
        ]
    )
