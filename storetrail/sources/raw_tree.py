"""Batch and streaming readers for the directory tree of raw JSON Lines files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)

from storetrail.functions.numbers import KIB, floor_div
from storetrail.functions.times import Instant, timestamp_literal
from storetrail.session import batched_listing
from storetrail.sources.files import UNLIMITED_FILE_AGE, Location, escape_glob
from storetrail.sources.layout import (
    CATEGORIES,
    PATH_DEPTH,
    account_glob,
    matches_layout,
    folder_hour,
    hour_globs,
    extract_path_field,
    providers_glob,
)
from storetrail.sources.tables import empty_dataframe

_LINES_SCHEMA = "file_path string, category string, appended_at timestamp, line_text string, line_no bigint"
_FILES_SCHEMA = "file_path string, file_size bigint"

# Split on line feeds only: a carriage return within a line is whitespace or corrupt data.
_READ_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}

# Glob expansion is sequential, so stop at the month level and let Spark list the rest in parallel.
_MONTH_GLOB = "y=*/m=*"

_SHARE_PLACEHOLDER = "{share}"

# Size of the line number range reserved for each file split.
LINE_NUMBERS_PER_PART = 2**32

# Half-open range [start, end) of hour folders; None selects all hours.
HourRange = tuple[Instant, Instant] | None


@dataclass(frozen=True)
class RawTree:
    """Reader for raw logs in a folder with one subfolder per share, or at a URI with a ``{share}`` container placeholder.

    Lines have the columns ``file_path`` (starting at the share), ``category``, ``appended_at`` (the file
    modification time), ``line_text`` and, in batch reads, ``line_no``. Files that do not match the layout are never
    opened, and a missing folder is treated as empty. Spark skips files whose names start with a dot or an underscore.
    """

    spark: SparkSession
    root: str

    def folder_of(self, share: str) -> str:
        """Return the path that contains a share's ``logs`` folder."""
        if share in ("", ".", "..") or "/" in share:
            raise ValueError(f"{share!r} is not the name of a share.")
        return (
            self.root.replace(_SHARE_PLACEHOLDER, share)
            if _SHARE_PLACEHOLDER in self.root
            else f"{self.root}/{share}"
        )

    def require_apart(self, share: str, target: str) -> None:
        """Raise if ``target`` overlaps the share's raw files, since writing there could overwrite them."""
        folder = self.folder_of(share)
        if Location(self.spark, folder).overlaps(Location(self.spark, target)):
            raise ValueError(
                f"The table at {target} overlaps the raw files at {folder}."
            )

    def require_share(self, share: str) -> None:
        """Raise if the share's folder is missing, so a mistyped name cannot overwrite a table with empty data."""
        self._require(self.folder_of(share))

    def shares(self) -> list[str]:
        """List the shares that have at least one log file."""
        names_df = (
            self._files(self._every_share())
            .select(extract_path_field("file_path", "share_name"))
            .distinct()
        )
        return sorted(name for (name,) in names_df.collect())

    def providers(self, share: str) -> list[str]:
        """List the names of a share's existing provider folders."""
        folders = Location(
            self.spark, f"{self._share(share)}/{providers_glob()}/*"
        ).matches()
        return sorted({folder.rpartition("/")[2] for folder in folders})

    def files(self, share: str, hours: HourRange = None) -> DataFrame:
        """Return ``file_path`` and ``file_size`` for a share's non-empty log files without opening them."""
        return self._files(self._share(share), hours).filter(col("file_size") > 0)

    def lines(
        self,
        share: str,
        categories: Sequence[str] = CATEGORIES,
        hours: HourRange = None,
    ) -> DataFrame:
        """Read a share's log lines, optionally limited to the given category and hour folders."""
        return self._lines(self._folders(self._share(share), categories, hours), hours)

    def all_lines(self) -> DataFrame:
        """Read the log lines of all shares."""
        return self._lines(self._folders(self._every_share()))

    def lines_of(self, share: str, file_paths: Sequence[str]) -> DataFrame:
        """Read log lines from the given paths, in the format returned by ``files``."""
        folder = self.folder_of(share)
        return self._lines(
            [f"{folder}/{path.partition('/')[2]}" for path in file_paths]
        )

    def stream(
        self,
        share: str,
        before: Instant | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream a share's log lines, excluding hours at or after ``before``.

        The file source never revisits a file it has listed. Open hours are therefore excluded by the
        glob rather than a filter, so a subsequent run with a later cutoff can pick them up.
        """
        time_globs = ",".join(
            [_MONTH_GLOB] if before is None else hour_globs("1970-01-01", before)
        )
        reader = self.spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE, **_READ_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        raw_df = reader.text(
            f"{self._share(share)}/{account_glob(self.spark)}/{{{time_globs}}}"
        )
        return _with_file_metadata(
            raw_df.filter(matches_layout(self.spark, _encoded_path()))
        )

    def _share(self, share: str) -> str:
        return escape_glob(self.folder_of(share))

    def _every_share(self) -> str:
        if _SHARE_PLACEHOLDER in self.root:
            raise ValueError(
                f"Containers cannot be listed, so name the shares to read from {self.root}."
            )
        self._require(self.root)
        return f"{escape_glob(self.root)}/*"

    def _require(self, folder: str) -> None:
        if not Location(self.spark, folder).exists():
            raise FileNotFoundError(f"There is no folder of raw logs at {folder}.")

    def _folders(
        self,
        share_glob: str,
        categories: Sequence[str] = CATEGORIES,
        hours: HourRange = None,
    ) -> list[str]:
        base_glob = f"{share_glob}/{account_glob(self.spark, categories)}"
        time_globs = [_MONTH_GLOB] if hours is None else hour_globs(*hours)
        return [
            folder
            for time_glob in time_globs
            for folder in Location(self.spark, f"{base_glob}/{time_glob}").matches()
        ]

    def _files(self, share_glob: str, hours: HourRange = None) -> DataFrame:
        folders = self._folders(share_glob, hours=hours)
        if not folders:
            return empty_dataframe(self.spark, _FILES_SCHEMA)
        return self._scan(folders, "binaryFile", hours).select(
            _file_path(), col("length").alias("file_size")
        )

    def _lines(self, paths: Sequence[str], hours: HourRange = None) -> DataFrame:
        return (
            _with_file_metadata(self._scan(paths, "text", hours), _line_no())
            if paths
            else empty_dataframe(self.spark, _LINES_SCHEMA)
        )

    def _scan(
        self, paths: Sequence[str], file_format: str, hours: HourRange
    ) -> DataFrame:
        with batched_listing(self.spark):
            raw_df = self.spark.read.load(
                list(map(escape_glob, paths)), file_format, **_READ_OPTIONS
            )
        path_filter = matches_layout(self.spark, _encoded_path())
        if hours is not None:
            partition_hour = folder_hour(_encoded_path())
            path_filter &= (partition_hour >= timestamp_literal(hours[0])) & (
                partition_hour < timestamp_literal(hours[1])
            )
        # Spark uses a _metadata filter to prune files before opening them, but also re-evaluates it for
        # every line. Skip the filter when the files it would exclude have no data to read.
        return (
            raw_df.filter(path_filter)
            if raw_df.filter(~path_filter.eqNullSafe(True)).rdd.getNumPartitions()
            else raw_df
        )


def _with_file_metadata(raw_df: DataFrame, *extra_columns: Column) -> DataFrame:
    return raw_df.select(
        _file_path(),
        extract_path_field(_encoded_path(), "category").alias("category"),
        col("_metadata.file_modification_time").alias("appended_at"),
        col("value").alias("line_text"),
        *extra_columns,
    )


def _line_no() -> Column:
    """Build a line number that increases within a file, with gaps, from the split's KiB offset and the task's row index."""
    split_offset_kib = floor_div(col("_metadata.file_block_start"), KIB)
    return (
        split_offset_kib * LINE_NUMBERS_PER_PART
        + monotonically_increasing_id() % LINE_NUMBERS_PER_PART
    ).alias("line_no")


def _encoded_path() -> Column:
    return substring_index("_metadata.file_path", "/", -PATH_DEPTH)


def _file_path() -> Column:
    # A plus sign is literal in a URI path, but url_decode would convert it to a space.
    return url_decode(replace(_encoded_path(), lit("+"), lit("%2B"))).alias("file_path")
