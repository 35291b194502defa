"""Recognising licenses by the digest of their canonical text, with built-in functions only.

The canonical form leaves out what copies of a license may differ in without differing in meaning: case, copyright
lines, list numbering, punctuation, white space and variant spellings. Any other change gives another digest, so an
altered license is never taken for the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    array_remove,
    col,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    split,
    when,
)

from storetrail.llm.corpus import repartition_if_small
from storetrail.operators.joins import broadcast_if_small
from storetrail.workspace import snapshot

# Wordings that mean the same in a license, and the one that is kept.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# After any comment marks, a line may hold a copyright statement or begin with a list number. A statement needs a sign,
# a year or a placeholder, since a wrapped sentence can begin with "copyright" too. Rights may be reserved below it.
_COPYRIGHT_STATEMENT = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)[ \t]*+\d{4}).*+"
    r"(?:[^\p{L}\p{N}]++all rights reserved(?=[^\p{L}\p{N}\n]*+$))?"
)
_LIST_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
_LINE_NOISE = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n]{{0,80}}?(?:{_COPYRIGHT_STATEMENT}|{_LIST_NUMBER})"
)


def canonical_text(text: Column | str) -> Column:
    """The letters and digits that remain of a text in canonical form; null for null."""
    return _normalize_spelling(replace(_normalize_lines(text), lit("\n")))


def license_digests(known: DataFrame) -> DataFrame:
    """Return one row per canonical ``digest`` of the ``known`` texts, with its ``license_id``.

    Rows without an id or without canonical text are ignored. Of several ids for one digest, the smallest is taken.
    """
    digests = known.select(
        _digest(canonical_text("text")).alias("digest"), "license_id"
    )
    return (
        digests.groupBy("digest").agg(F.min("license_id").alias("license_id")).dropna()
    )


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up each entire text, and each of its entire lines, among the ``known`` ``license_id`` and ``text``.

    Returns ``doc_id``, ``scope``, the SHA-256 ``digest`` of the canonical form, and ``license_id``. Every row of
    ``docs`` gives one row of scope 'text', whose license is null unless the entire text is a known one; frequent
    digests without a license are candidates for the catalogue. Each distinct line that is known adds a row of scope
    'line'. Nothing is shuffled while the catalogue is small enough to broadcast.

    A text of which nothing remains, null included, has no digest and no license. Each row is scanned on its own,
    whatever its id. Other columns are ignored, no rows give no rows, and an empty catalogue matches nothing.
    """
    catalogue = broadcast_if_small(snapshot(license_digests(known), "licenses"))
    lines = col("lines")
    parts = array_prepend(
        array_remove(array_distinct(split(lines, "\n")), ""), replace(lines, lit("\n"))
    )
    scope = when(col("part_no") > 0, "line").otherwise("text")
    return (
        repartition_if_small(docs)
        .select("doc_id", _normalize_lines("text").alias("lines"))
        .select("doc_id", posexplode_outer(parts).alias("part_no", "part"))
        .select(
            "doc_id",
            scope.alias("scope"),
            _digest(_normalize_spelling(col("part"))).alias("digest"),
        )
        .join(catalogue, "digest", "left")
        .filter((col("scope") == "text") | col("license_id").isNotNull())
        .select("doc_id", "scope", "digest", "license_id")
    )


def _normalize_lines(text: Column | str) -> Column:
    """Lower-case letters, digits and line breaks, without copyright statements and list numbers."""
    plain = replace(replace(lower(text), lit("\r"), lit("\n")), lit("&"), lit("and"))
    return regexp_replace(
        regexp_replace(plain, _LINE_NOISE, ""), r"[^a-z\n\p{L}\p{N}]+", ""
    )


def _normalize_spelling(bare: Column) -> Column:
    for variant, kept in EQUIVALENT_SPELLINGS.items():
        bare = replace(bare, lit(variant.replace(" ", "")), lit(kept.replace(" ", "")))
    return bare


def _digest(canonical: Column) -> Column:
    return nullif(sha2(canonical, 256), sha2(lit(""), 256))
