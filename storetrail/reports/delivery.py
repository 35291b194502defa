"""Data quality reports on log delivery: file completeness, schema drift and delivery lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    stack,
    struct,
    timestamp_micros,
    when,
)

from storetrail.functions.documents import (
    json_type,
    variant_to_map,
    unwrap_untyped_envelope,
    parse_untyped_envelope,
    variant_sql_type,
)
from storetrail.functions.numbers import floor_div
from storetrail.functions.requests import delivery_lag, has_time
from storetrail.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    Instant,
    epoch_micros,
    periods_since,
    utc_date,
)
from storetrail.operators.filters import where_computed
from storetrail.operators.joins import join_groups
from storetrail.session import overridden
from storetrail.sources.layout import (
    matches_layout,
    folder_hour,
    extract_path_field,
    extract_path_fields,
)
from storetrail.workspace import checkpoint


def log_file_catalog(archive: DataFrame) -> DataFrame:
    """List each archived file with its size and, if its path matches the layout, the fields parsed from the path."""
    file_stats_df = archive.groupBy("file_path").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line_text") + 1).alias("byte_count"),
        F.max("appended_at").alias("last_appended_at"),
    )
    path_fields = (
        when(col("in_layout"), field).alias(name)
        for name, field in extract_path_fields("file_path").items()
    )
    return file_stats_df.withColumn(
        "in_layout", matches_layout(archive.sparkSession, "file_path")
    ).select(
        "file_path",
        "in_layout",
        *path_fields,
        "line_count",
        "byte_count",
        "last_appended_at",
    )


def missing_log_hours(files: DataFrame, start: Instant, hours: int) -> DataFrame:
    """Find gaps in the hourly log files of each account and category, over ``hours`` hours from ``start``.

    Only ``file_path`` is read. Accounts and categories with no files at all cannot be detected and are not reported.
    """
    group_keys = ("share_name", "account", "category")
    hour_offset = periods_since(folder_hour("file_path"), HOUR, start)
    # Spark would optimize away a plain distinct before collect_set and then parse the path of every line.
    paths_df = files.groupBy("file_path").count()
    observed_hours_df = (
        where_computed(
            paths_df,
            (col("count") > 0) & matches_layout(files.sparkSession, "file_path"),
        )
        .groupBy(
            *(extract_path_field("file_path", key).alias(key) for key in group_keys)
        )
        .agg(
            sort_array(
                collect_set(when(hour_offset.between(0, hours - 1), hour_offset))
            ).alias("hours")
        )
    )
    adjacent_pairs = arrays_zip(
        array_prepend("hours", lit(-1).cast("bigint")).alias("previous"),
        array_append("hours", lit(hours).cast("bigint")).alias("next"),
    )
    gap_start = col("previous") + 1
    gap_end = col("next")
    return (
        observed_hours_df.select(*group_keys, inline(adjacent_pairs))
        .filter(gap_start < gap_end)
        .select(
            *group_keys,
            timestamp_micros(gap_start * HOUR + epoch_micros(start)).alias("gap_start"),
            timestamp_micros(gap_end * HOUR + epoch_micros(start)).alias("gap_end"),
            (gap_end - gap_start).cast("int").alias("missing_hours"),
        )
    )


def file_closing_delays(archive: DataFrame) -> DataFrame:
    """Measure how long each share's files receive appends after their hour, to tune the streaming grace period.

    For each integer ``grace_hours``, reports the files completed and lines appended in that hour, and the
    cumulative fraction of lines that a load with that grace period would ingest.
    """
    is_log_file = (
        matches_layout(archive.sparkSession, "file_path")
        & folder_hour("file_path").isNotNull()
    )
    grace_hours = greatest(
        col("hour_no") - periods_since(folder_hour("file_path"), HOUR), lit(0)
    )
    # In both windows, a partition has one row per hour with appends, regardless of the line count.
    is_last_hour = col("hour_no") == F.max("hour_no").over(
        Window.partitionBy("file_path")
    )
    share_window = Window.partitionBy("share_name")
    return (
        archive.groupBy(
            "file_path", periods_since("appended_at", HOUR).alias("hour_no")
        )
        .agg(count("*").alias("lines"))
        .withColumn("is_last", is_last_hour)
        .transform(where_computed, is_log_file)
        .groupBy(
            extract_path_field("file_path", "share_name").alias("share_name"),
            grace_hours.alias("grace_hours"),
        )
        .agg(
            count_if("is_last").alias("files_completed"), F.sum("lines").alias("lines")
        )
        .withColumn(
            "seen_share",
            F.sum("lines").over(share_window.orderBy("grace_hours"))
            / F.sum("lines").over(share_window),
        )
    )


def raw_schema_report(lines: DataFrame) -> DataFrame:
    """Profile each category's observed fields and JSON types, two levels deep, with the hour each first appeared.

    This replaces schema inference: loads use a fixed schema, and this report reveals schema drift.
    """
    with overridden(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        field_counts_df = checkpoint(_count_json_fields(lines))
    top_level_cols = ("name", "kind", "lines")
    nested_cols = (concat("name", lit("."), "inner_name"), "inner_kind", "inner_lines")
    fields_df = (
        field_counts_df.select(
            "category",
            "hour",
            stack(lit(2), *top_level_cols, *nested_cols).alias(
                "field_name", "kind", "lines"
            ),
        )
        .filter(col("field_name").isNotNull())
        .groupBy("category", "field_name", json_type(col("kind")).alias("json_type"))
        .agg(
            F.sum("lines").alias("line_count"), F.min("hour").alias("first_folder_hour")
        )
    )
    totals_df = field_counts_df.groupBy("category").agg(
        F.sum("lines_begun").alias("category_lines")
    )
    return join_groups(fields_df, totals_df, ["category"]).select(
        "category",
        "field_name",
        "json_type",
        "line_count",
        (col("line_count") / col("category_lines")).alias("line_share"),
        "first_folder_hour",
    )


def delivery_health(
    requests: DataFrame, late_threshold: int = 15 * MINUTE
) -> DataFrame:
    """Count late records, redelivered records and records without a timestamp, per share and arrival date."""
    has_correlation_id = col("correlation_id").isNotNull()
    daily_stats_df = requests.groupBy(
        "share_name", utc_date("arrived_at").alias("arrival_date")
    ).agg(
        count("*").alias("deliveries"),
        count_if(~has_time()).alias("untimed"),
        count_if(has_correlation_id).alias("identified"),
        count_if(delivery_lag() > late_threshold).alias("late"),
        floor_div(F.max(delivery_lag()), SECOND).alias("max_lag_seconds"),
    )
    first_delivery_counts_df = (
        requests.filter(has_correlation_id)
        .groupBy("account", "correlation_id")
        .agg(F.min(struct("arrived_at", "share_name")).alias("first"))
        .groupBy("first.share_name", utc_date("first.arrived_at").alias("arrival_date"))
        .agg(count("*").alias("originals"))
    )
    return daily_stats_df.join(
        first_delivery_counts_df, ["share_name", "arrival_date"], "left"
    ).select(
        "share_name",
        "arrival_date",
        "deliveries",
        "untimed",
        (col("identified") - coalesce("originals", lit(0))).alias("redelivered"),
        "late",
        "max_lag_seconds",
    )


def _count_json_fields(lines: DataFrame) -> DataFrame:
    """Count the lines that parse as JSON objects, by top-level field and, for object values, by nested field.

    An object field explodes into one row per nested field, and only the first is counted in ``lines``. Likewise,
    only a line's first field is counted in ``lines_begun``. This yields all three counts from a single parse.
    """
    parsed_df = lines.withColumn("members", parse_untyped_envelope("line_text"))
    parsed_df = parsed_df.withColumn("members", unwrap_untyped_envelope(col("members")))
    is_first_nested_field, is_first_field = (
        coalesce(name, lit(0)) == 0 for name in ("inner_place", "place")
    )
    return (
        where_computed(parsed_df, col("members").isNotNull())
        .select("category", folder_hour("file_path").alias("hour"), "members")
        .select(
            "category",
            "hour",
            posexplode_outer("members").alias("place", "name", "value"),
        )
        .withColumn("members", variant_to_map(col("value")))
        .withColumn(
            "kind",
            when(col("members").isNotNull(), "OBJECT").otherwise(
                variant_sql_type(col("value"))
            ),
        )
        .select(
            "*",
            posexplode_outer("members").alias(
                "inner_place", "inner_name", "inner_value"
            ),
        )
        .groupBy(
            "category",
            "name",
            "kind",
            "inner_name",
            variant_sql_type(col("inner_value")).alias("inner_kind"),
        )
        .agg(
            count("*").alias("inner_lines"),
            count_if(is_first_nested_field).alias("lines"),
            count_if(is_first_nested_field & is_first_field).alias("lines_begun"),
            F.min("hour").alias("hour"),
        )
    )
