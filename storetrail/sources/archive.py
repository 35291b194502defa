"""The line archive: a raw tree stored as a single table with one row per line, instead of many small files.

Its columns are ``file_path``, ``line_no``, ``appended_at`` and ``line_text``.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    lpad,
    regexp_replace,
    substring_index,
    xxhash64,
)

from storetrail.functions.numbers import floor_div
from storetrail.session import shuffle_partitions
from storetrail.sources.files import Location
from storetrail.sources.layout import matches_layout, extract_path_field
from storetrail.sources.raw_tree import RawTree
from storetrail.sources.tables import read_table
from storetrail.workspace import create_scratch_folder

# Limits each chunk to about 100 MB of log lines.
LINE_NUMBERS_PER_CHUNK = 150_000


def read_archive(
    spark: SparkSession, data_dir: str, share: str | None = None
) -> DataFrame:
    """Read the ``log_lines`` rows with valid log file paths, optionally filtered by share, and add ``category``."""
    archive = read_table(spark, data_dir, "log_lines")
    if share is not None:
        archive = archive.filter(col("file_path").startswith(f"{share}/"))
    return archive.filter(matches_layout(spark, "file_path")).withColumn(
        "category", extract_path_field("file_path", "category")
    )


def archive_tree(tree: RawTree, data_dir: str) -> None:
    """Write the lines of all shares to the ``log_lines`` table in ``data_dir``. The table must not exist yet."""
    tree.all_lines().drop("category").write.parquet(f"{data_dir}/log_lines.parquet")


def restore_tree(spark: SparkSession, data_dir: str, raw_root: str) -> int:
    """Restore the archive in ``data_dir`` to a new raw tree, without chunking. Return the number of files."""
    if Location(spark, raw_root).exists():
        raise FileExistsError(
            f"{raw_root} exists already, and restoring could replace files in it."
        )
    return restore_files(read_table(spark, data_dir, "log_lines"), raw_root)


@contextmanager
def staged_tree(lines: DataFrame) -> Iterator[str]:
    """Stage archived lines as a temporary raw tree, chunked by ``split_into_chunks``, and yield its root."""
    with create_scratch_folder(lines.sparkSession, "raw") as root:
        restore_files(split_into_chunks(lines), root)
        yield root


@contextmanager
def staged_share(lines: DataFrame, share: str) -> Iterator[str]:
    """Stage one share's lines with ``staged_tree``, creating the share folder even if there are no lines."""
    spark = lines.sparkSession
    with staged_tree(lines) as root:
        Location(spark, RawTree(spark, root).folder_of(share)).make_folder()
        yield root


def split_into_chunks(
    lines: DataFrame, line_numbers: int = LINE_NUMBERS_PER_CHUNK
) -> DataFrame:
    """Assign a chunk path to each ``line_no`` range of size ``line_numbers``, so no task has to write a whole file.

    Chunks are named ``piece-<file>.<number>`` so that they sort in line order, and so that Spark neither
    skips them as hidden files (leading dot or underscore) nor infers compression from the extension.
    """
    file_name = substring_index("file_path", "/", -1)
    folder = left("file_path", length("file_path") - length(file_name))
    # Flip the sign bit so that negative numbers also sort first lexicographically.
    chunk_id = lpad(
        F.hex(floor_div(col("line_no"), line_numbers).bitwiseXOR(-(2**63))), 16, "0"
    )
    return lines.withColumn(
        "file_path", concat(folder, lit("piece-"), file_name, lit("."), chunk_id)
    )


def original_file_path(chunk_path: Column | str) -> Column:
    """Return the original file path for a chunk path."""
    return regexp_replace(chunk_path, r"(^|/)piece-([^/]*)\.\p{XDigit}{16}\z", "$1$2")


def restore_files(
    lines: DataFrame, root: str, order_by: Sequence[str] = ("line_no",)
) -> int:
    """Write archived lines to files under ``root`` and return the number of files.

    Spark's writers generate their own file names, so tasks write through Arrow's file system API instead.
    Each file write is atomic and idempotent: a retried task writes the same bytes.
    """
    spark = lines.sparkSession
    uri = re.sub(r"^s3[an]:", "s3:", Location(spark, root).uri)
    # Partition by a hash rather than the path itself. After a join on the path, Spark would skip this shuffle and
    # might then replan the join so that a file's lines span multiple tasks, which would overwrite each other.
    path_hash = xxhash64("file_path")
    sorted_lines = (
        lines.repartition(shuffle_partitions(spark), path_hash)
        .sortWithinPartitions(path_hash, "file_path", *order_by)
        .select(
            "file_path", concat("line_text", lit("\n")).cast("binary").alias("line")
        )
    )
    return (
        sorted_lines.mapInArrow(_file_writer(uri), "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def _file_writer(
    uri: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the writer as a closure, which is serialized by value, so executors do not need this package."""

    def iter_file_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            paths = pc.run_end_encode(batch["file_path"])
            lines_by_path = pa.ListArray.from_arrays(
                [0, *paths.run_ends.to_pylist()], batch["line"].cast(pa.binary())
            )
            yield from zip(
                paths.values.to_pylist(), pc.binary_join(lines_by_path, b"").to_pylist()
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        file_count = 0
        for path, contents in groupby(iter_file_contents(batches), key=itemgetter(0)):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"{path!r} is not a plain relative path.")
            folder, _, file_name = f"{root}/{path}".rpartition("/")
            temp_path = f"{folder}/.{uuid.uuid4().hex}-{file_name}"
            fs.create_dir(folder)
            with fs.open_output_stream(temp_path) as stream:
                for _, data in contents:
                    stream.write(data)
            fs.move(temp_path, f"{folder}/{file_name}")
            file_count += 1
        yield pa.RecordBatch.from_pydict({"files": [file_count]})

    return write_partition
