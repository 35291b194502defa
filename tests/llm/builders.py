"""Builders for small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "group",
    "spans",
    "draw",
    "bucket",
    "at",
    "digest",
    "a.b",
)


def make_words(seed: object, num_words: int) -> list[str]:
    """Generate deterministic random words. Sequences from different seeds have no passage in common."""
    rng = Random(str(seed))
    return [f"w{rng.randrange(5000)}" for _ in range(num_words)]


def make_text(seed: object, num_words: int) -> str:
    """Return the output of ``make_words`` joined with spaces."""
    return " ".join(make_words(seed, num_words))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows and add the ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
