"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Its result is written to Parquet
and read back, so losing an executor never recomputes an earlier stage. All stages except the last preserve their
input columns, including extra columns of any name.

Texts are never truncated. Null and empty texts are not treated as toxic or as duplicates, and are packed as a single
EOS token. The deduplication stages treat rows with the same id as one document and pass rows with a null id through
unchanged. A null source counts as a separate source. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from storetrail.llm import minhash, mixing, plans, substrings, toxicity
from storetrail.llm.corpus import read_table, unnest_columns, nest_columns
from storetrail.sources.files import escape_glob
from storetrail.workspace import create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in the data directory."""
    return toxicity.drop_toxic(docs, plans.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence and update ``n_chars``. No documents are dropped."""
    deduped_df = substrings.remove_repeats(
        nest_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unnest_columns(deduped_df, text=col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Repeated documents keep their ``doc_id``."""
    weighting = mixing.round_robin_weights(plans.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weighting, plans.BUDGET_SHARE, plans.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every document, including repeats, a position in a training sequence."""
    return plans.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory and return the packing manifest.

    Each stage writes to a new ``<out_dir>/<stage>``. ``out_dir`` defaults to a new path under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or create_scratch_folder(spark, "corpus").path
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(
            escape_glob(f"{out_dir}/{name}")
        )
    return docs
