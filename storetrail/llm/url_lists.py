"""Point-in-time filtering of captured URLs against the blocklists and allowlists in effect at fetch time.

Each list is a history of dated entries. An entry's ``pattern`` is a domain with an optional path prefix, such as
``example.org`` or ``blog.example.org/drafts``, and also matches subdomains and subpaths. Host matching ignores case,
port and user info. Paths match on whole segments, ignoring the query and fragment.

The as-of join unions captures and entries into one timeline per pattern and forward-fills the entries, partitioned
by time slice. This avoids a join explosion or a single-task sort, even for a host with a third of all captures and
a long history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    split,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from storetrail.functions.times import HOUR
from storetrail.llm.corpus import unnest_columns, nest_columns
from storetrail.operators.joins import broadcast_if_small, join_groups
from storetrail.operators.running import RunningAggregate, compute_running_aggregates
from storetrail.workspace import snapshot

# Entry actions in ascending priority, used to break ties for the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"

_MAX_VALID_TO = 2**63 - 1


def validity_intervals(entries: DataFrame, slice_width: int = HOUR) -> DataFrame:
    """Convert dated ``entries`` to ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    Entries have ``list_name``, ``pattern``, ``action``, ``dated_at`` and ``expires_at``. A block or allow entry is
    valid from its date until it expires or the same list has a newer entry for the pattern, whichever comes first.
    ``valid_to`` is exclusive, and null if neither happens. A remove entry only closes the previous interval.

    Entries without a date, a host or a known action are ignored. Entries with the same date are deduplicated by
    strictest action, then latest expiry, so duplicate rows have no effect. A null list name is treated as its own list.
    """
    labels, segments = _split_url("pattern")
    valid_entries = entries.select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        unix_micros("dated_at").alias("at"),
        array_position(lit(list(ACTIONS)), col("action")).alias("strictness"),
        coalesce(unix_micros("expires_at"), lit(_MAX_VALID_TO)).alias("expiry"),
        "action",
    ).filter(
        col("at").isNotNull() & (col("strictness") > 0) & col("pattern").rlike("^[^/]")
    )
    running_aggs = {
        "next_at": RunningAggregate(F.min, col("at"), ahead=True, strict=True)
    }
    strictest_entry = F.max(struct("strictness", "expiry", "action")).alias("entry")
    end = least("next_at", "entry.expiry")
    return (
        compute_running_aggregates(
            valid_entries,
            ["list_name", "pattern"],
            "at",
            running_aggs,
            [strictest_entry],
            slice_width,
        )
        .filter((col("entry.action") != "remove") & (end > col("at")))
        .select(
            "list_name",
            "pattern",
            "entry.action",
            timestamp_micros("at").alias("valid_from"),
            timestamp_micros(nullif(end, lit(_MAX_VALID_TO))).alias("valid_to"),
        )
    )


def classify_captures(
    captures: DataFrame, entries: DataFrame, slice_width: int = HOUR
) -> DataFrame:
    """Classify each row of ``captures`` by matching its ``url`` against the ``entries`` active at ``fetched_at``.

    Adds ``verdict`` ('block', 'allow' or 'unlisted') and the best match's ``list_name``, ``pattern`` and ``valid_from``,
    replacing any existing columns with those names. Active entries are ranked by longest host, then longest path,
    then block over allow, then latest end time, then the list name that sorts last.

    Captures with no host or fetch time get 'unknown'. If there are no entries, all other captures are 'unlisted'.
    Duplicate rows are preserved, URLs may be of any length, and empty input returns an empty result.
    """
    intervals = snapshot(validity_intervals(entries, slice_width), "intervals")
    keyed_captures = nest_columns(
        captures, url=col("url"), at=unix_micros("fetched_at")
    )
    candidates = snapshot(
        _find_candidate_patterns(
            keyed_captures.select("url", "at").dropna(), intervals
        ),
        "probes",
    )

    end = coalesce(unix_micros("valid_to"), lit(_MAX_VALID_TO)).alias("end")
    start_events = intervals.select(
        "pattern",
        unix_micros("valid_from").alias("at"),
        struct(end, "list_name", "valid_from", "action").alias("entry"),
    )
    timeline = start_events.unionByName(
        candidates.select("pattern", "at"), allowMissingColumns=True
    )
    # Track only the latest-ending entry started so far: if any entry is still active, that one is.
    running_aggs = {
        action: RunningAggregate(
            F.max, when(col("entry.action") == action, col("entry"))
        )
        for action in ("block", "allow")
    }
    active_entry = coalesce(
        *(when(col(action)["end"] > col("at"), col(action)) for action in running_aggs)
    )
    states = compute_running_aggregates(
        timeline, ["pattern"], "at", running_aggs, slice_width=slice_width
    )
    best_matches = (
        join_groups(
            candidates,
            states.select("pattern", "at", active_entry.alias("entry")).dropna(),
            ["pattern", "at"],
        )
        .groupBy("url", "at")
        .agg(
            F.max(struct("host_depth", "path_depth", "pattern", "entry")).alias(
                "decisive"
            )
        )
    )

    is_classifiable = col("at").isNotNull() & (array_size(_split_url("url")[0]) > 0)
    return unnest_columns(
        join_groups(keyed_captures, best_matches, ["url", "at"], "left"),
        verdict=coalesce(
            "decisive.entry.action",
            when(is_classifiable, "unlisted").otherwise("unknown"),
        ),
        list_name=col("decisive.entry.list_name"),
        pattern=col("decisive.pattern"),
        valid_from=col("decisive.entry.valid_from"),
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the rows of ``captures`` that were not blocked at fetch time, unchanged."""
    classified = classify_captures(
        nest_columns(captures, url=col("url"), fetched_at=col("fetched_at")), entries
    )
    return unnest_columns(classified.filter(col("verdict") != "block"))


def _find_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture and pattern matching its URL, regardless of when the pattern was listed."""
    # Cap the depth at that of the deepest listed pattern. Nothing deeper can match, and it bounds the work on long URLs.
    max_labels, max_segments = intervals.agg(
        *(F.max(array_size(part)) for part in _split_url("pattern"))
    ).first()
    labels = col("labels")
    segments = col("segments")
    host_depth = col("host_depth")

    def explode_depths(min_depth: int, parts: Column, max_depth: int | None) -> Column:
        return explode(
            sequence(
                lit(min_depth), least(array_size(parts), lit(max_depth or min_depth))
            )
        )

    pattern = _build_pattern(
        F.slice(labels, -host_depth, host_depth),
        F.slice(segments, 1, col("path_depth")),
    )
    candidates = (
        captures.withColumns(dict(zip(("labels", "segments"), _split_url("url"))))
        .filter(array_size(labels) > 0)
        .withColumn("host_depth", explode_depths(1, labels, max_labels))
        .withColumn("path_depth", explode_depths(0, segments, max_segments))
        .select("url", "at", "host_depth", "path_depth", pattern.alias("pattern"))
    )
    return join_groups(
        candidates,
        broadcast_if_small(intervals.select("pattern").distinct()),
        ["pattern"],
        "left_semi",
    )


def _split_url(url_col: str) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (regexp_extract(url_col, _URL_PATTERN, group) for group in (1, 2))
    return array_remove(split(lower(host), r"\."), ""), array_remove(
        split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
