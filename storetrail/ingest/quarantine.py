"""Load logs with validation, routing invalid lines to a quarantine table instead of the log tables."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from storetrail.ingest.parse import (
    NUMBERS,
    decode_lines,
    raw_field,
    flatten_records,
    mask_by_category,
    with_derived_columns,
)
from storetrail.session import run_concurrently
from storetrail.sources.files import Location
from storetrail.sources.layout import extract_path_field
from storetrail.sources.log_table import LOG_COLUMNS, LogTable, table_name_for
from storetrail.sources.raw_tree import RawTree
from storetrail.sources.tables import save_table
from storetrail.workspace import brief_snapshot

ACCEPTED = "accepted"


@dataclass(frozen=True)
class ValidatedLoad:
    """Outputs of a validated load: per-share tables, quarantined lines, and line counts by file and verdict."""

    tables: dict[str, LogTable]
    quarantine: DataFrame
    verdicts: DataFrame


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return log rows with ``file_path``, a ``verdict`` and, for rejected rows, the original ``line_text``.

    The verdict is the first match among ``not_json``, ``bad_time``, ``bad_number`` and ``accepted``.
    Missing or extra fields are allowed, as are invalid values in fields that do not apply to the category.
    """
    numeric_cols = (name for name in LOG_COLUMNS if name in NUMBERS)
    cast_errors = (
        col(name).isNull() & mask_by_category(name, raw_field(name)).isNotNull()
        for name in numeric_cols
    )
    verdict = (
        when(col("record").isNull(), "not_json")
        .when(col("timestamp").isNull(), "bad_time")
        .when(reduce(or_, cast_errors), "bad_number")
        .otherwise(ACCEPTED)
    )
    parsed_df = with_derived_columns(
        flatten_records(
            decode_lines(lines_df),
            keep=("file_path", "category", "line_text", "record"),
        )
    )
    rejected_text = when(col("verdict") != ACCEPTED, col("line_text")).alias(
        "line_text"
    )
    return parsed_df.withColumn("verdict", verdict).select(
        "file_path", "verdict", rejected_text, *LOG_COLUMNS
    )


def load_validated(
    spark: SparkSession, raw_root: str, processed_root: str, prefix: str = "validated"
) -> ValidatedLoad:
    """Validate all shares and load them into tables whose names start with ``prefix``.

    The JSON is parsed once into a staging table, from which all outputs are written. Each output is
    fully overwritten, so the job is idempotent.
    """
    lines_df = RawTree(spark, raw_root).all_lines()
    if Location(spark, raw_root).overlaps(Location(spark, processed_root)):
        raise ValueError(
            f"The tables under {processed_root} overlap the raw files at {raw_root}."
        )
    validated_df = validate_lines(lines_df).withColumn(
        "share_name", extract_path_field("file_path", "share_name")
    )
    with brief_snapshot(validated_df, "judged", "share_name") as staged_df:
        rejected_df = staged_df.filter(col("verdict") != ACCEPTED).select(
            "file_path", "line_text", "verdict"
        )
        quarantine_df = save_table(
            rejected_df.hint("rebalance"), processed_root, f"{prefix}_quarantine"
        )
        counts_df = staged_df.groupBy("file_path", "verdict").agg(
            count("*").alias("line_count")
        )
        verdicts_df = save_table(counts_df, processed_root, f"{prefix}_verdicts")

        def load_share(share: str) -> LogTable:
            table = LogTable(spark, processed_root, table_name_for(share, prefix))
            table.overwrite(
                staged_df.filter(
                    (col("share_name") == share) & (col("verdict") == ACCEPTED)
                )
            )
            return table

        shares = (
            verdicts_df.select(extract_path_field("file_path", "share_name"))
            .distinct()
            .collect()
        )
        return ValidatedLoad(
            run_concurrently(spark, load_share, sorted(name for (name,) in shares)),
            quarantine_df,
            verdicts_df,
        )
