"""The folder layout of the storage service's logs.

    <share>/logs/<category>/subscriptions/<id>/resourceGroups/<group>/providers/<provider>/
        storageAccounts/<account>/blobServices/default/y=YYYY/m=MM/d=DD/h=HH/m=MM/<file>

The key ``m`` is used for both month and minute, so Spark's partition discovery cannot handle these
folders. Instead, globs prune the file listing and fields are parsed from the path.
"""

import re
from calendar import monthrange
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    lit,
    rlike,
    substring,
    substring_index,
    try_make_timestamp,
)

from storetrail.functions.times import Instant, as_utc

# Session config key for the provider folder name.
PROVIDER_SETTING = "spark.storetrail.provider"
DEFAULT_PROVIDER = "Cloud.Storage"

ASSET = "logs"
CATEGORIES = ("read", "write", "delete")

# Number of path segments, starting at the share, and the 1-based position of each field.
PATH_DEPTH = 19
_PATH_FIELD_POSITIONS = {
    "share_name": 1,
    "category": 3,
    "subscription_id": 5,
    "resource_group": 7,
    "account": 11,
}

# Template for the time folders directly above a file. Each time component has a fixed offset.
_TIME_FOLDERS = "y=YYYY/m=MM/d=DD/h=HH/m=NN"


def matches_layout(spark: SparkSession, path: Column | str) -> Column:
    """Check whether a path, starting at the share, matches the log file layout."""
    pattern = (
        rf"^[^/]+/{ASSET}/(?:{'|'.join(CATEGORIES)})/subscriptions/[^/]+/resourceGroups/[^/]+"
        rf"/providers/{re.escape(get_provider(spark))}/storageAccounts/[^/]+/blobServices/default"
        r"/y=\d{4}/m=\d\d/d=\d\d/h=\d\d/m=\d\d/[^/]+\z"
    )
    return rlike(path, lit(pattern))


def account_glob(spark: SparkSession, categories: Sequence[str] = CATEGORIES) -> str:
    """Build the share-relative glob that matches the parents of the year folders."""
    return f"{providers_glob(categories)}/{get_provider(spark)}/storageAccounts/*/blobServices/default"


def providers_glob(categories: Sequence[str] = CATEGORIES) -> str:
    """Build the share-relative glob that matches the ``providers`` folders."""
    if not categories or not set(categories) <= set(CATEGORIES):
        raise ValueError(f"Choose categories from {CATEGORIES}, not {categories!r}.")
    selected_categories = ",".join(name for name in CATEGORIES if name in categories)
    return (
        f"{ASSET}/{{{selected_categories}}}/subscriptions/*/resourceGroups/*/providers"
    )


def extract_path_field(path: Column | str, name: str) -> Column:
    """Extract ``share_name``, ``category``, ``subscription_id``, ``resource_group`` or ``account`` from a log path."""
    return substring_index(
        substring_index(path, "/", _PATH_FIELD_POSITIONS[name]), "/", -1
    )


def extract_path_fields(path: Column | str) -> dict[str, Column]:
    """Extract all fields encoded in a log file path."""
    fields = {name: extract_path_field(path, name) for name in _PATH_FIELD_POSITIONS}
    return {**fields, "folder_time": _folder_time(path, _extract_time_part(path, "NN"))}


def folder_hour(path: Column | str) -> Column:
    """Return the UTC hour encoded in a log file path as a timestamp, or null if it is invalid."""
    return _folder_time(path, lit(0))


def time_folders(path: Column | str) -> Column:
    """Return the path suffix starting at the year folder, which sorts chronologically."""
    return substring_index(path, "/", -_TIME_FOLDERS.count("/") - 2)


def hour_globs(start: Instant, end: Instant) -> list[str]:
    """Build globs for the hour folders from ``start`` (inclusive) to ``end`` (exclusive).

    Whole days, months and years are matched at their own folder level, so there are at most seven globs.
    """
    start, end = _ceil_to_hour(as_utc(start)), _ceil_to_hour(as_utc(end))
    values_by_prefix = defaultdict(list)
    while start < end:
        template, period_end = next(
            period for period in _calendar_folders_from(start) if period[1] <= end
        )
        prefix, _, value = template.format(start).rpartition("=")
        values_by_prefix[prefix].append(value)
        start = period_end
    return [
        f"{prefix}={{{','.join(values)}}}"
        for prefix, values in values_by_prefix.items()
    ]


def get_provider(spark: SparkSession) -> str:
    """Return the provider folder name configured for the session."""
    return spark.conf.get(PROVIDER_SETTING, DEFAULT_PROVIDER)


def _calendar_folders_from(start: datetime) -> list[tuple[str, datetime]]:
    """Return the folder template and end time of each calendar period beginning at ``start``, longest first."""
    year = "y={0.year:04}"
    month = year + "/m={0.month:02}"
    day = month + "/d={0.day:02}"
    periods = [(day + "/h={0.hour:02}", start + timedelta(hours=1))]
    if start.hour == 0:
        periods.append((day, start + timedelta(days=1)))
        if start.day == 1:
            periods.append(
                (month, start + timedelta(days=monthrange(start.year, start.month)[1]))
            )
            if start.month == 1:
                periods.append((year, start.replace(year=start.year + 1)))
    return periods[::-1]


def _ceil_to_hour(timestamp: datetime) -> datetime:
    truncated = timestamp.replace(minute=0, second=0, microsecond=0)
    return truncated if truncated == timestamp else truncated + timedelta(hours=1)


def _extract_time_part(path: Column | str, placeholder: str) -> Column:
    return substring(
        time_folders(path), _TIME_FOLDERS.index(placeholder) + 1, len(placeholder)
    ).try_cast("int")


def _folder_time(path: Column | str, minute: Column) -> Column:
    fields = [
        _extract_time_part(path, placeholder)
        for placeholder in ("YYYY", "MM", "DD", "HH")
    ]
    return try_make_timestamp(*fields, minute, lit(0), lit("UTC"))
