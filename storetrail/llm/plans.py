"""Query plans that apply the corpus operators to a data directory with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from storetrail.llm import (
    cross_entropy,
    licenses,
    minhash,
    mixing,
    packing,
    projections,
    substrings,
    tokens,
    toxicity,
)
from storetrail.llm.corpus import held_out, read_table
from storetrail.llm.known_licenses import known_licenses

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2.0


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a hash of its remaining text."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    # Only replace whitespace that is not already a single space.
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D]\s*| \s+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's representative."""
    return minhash.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the high-quality labelled documents, relative to the full corpus."""
    positive_labels = _training_labels(spark, data_dir).filter(col("quality") == 1)
    return cross_entropy.cross_entropy_difference(
        read_table(spark, data_dir, "documents"), positive_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "margin",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known license matching each document's full text, and any licenses declared in its lines."""
    return licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), known_licenses(spark)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label and flag each cluster's representative."""
    return projections.embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix_plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, returning one row per piece with a checksum in place of its token ids."""
    pieces = tokens.token_pieces(docs)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``."""
    return toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), _training_labels(spark, data_dir)
    )


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())
