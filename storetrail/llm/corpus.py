"""Corpus table schemas and helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_count,
    struct,
)

from storetrail.session import overridden
from storetrail.workspace import snapshot

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"

FOLDS = 5

# The minimum split size Spark uses for a file scan.
_SMALLEST_SCAN_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def utf8(text_col: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout, whose labels must not be trained on; false for a null id."""
    return (crc32(col(id_col).cast("string")) % FOLDS).eqNullSafe(0)


def select_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as binary, as the array code expects, followed by ``extra_cols``."""
    return repartition_if_small(docs_df).select(
        col("doc_id").cast("bigint"), utf8("text").alias("text"), *extra_cols
    )


def text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` across all cores if the input is so small that a scan would leave some idle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        rows.repartition(parallelism)
        if estimated_bytes < parallelism * _SMALLEST_SCAN_BYTES
        else rows
    )


def snapshot_and_free_shuffle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` with ``snapshot`` and clean up the upstream shuffle files as soon as the write finishes."""
    with overridden(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return snapshot(rows, label)


def nest_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unnest_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct. ``result_cols`` replace columns of the same name, or are appended."""
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
