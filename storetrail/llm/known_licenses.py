"""A starter catalogue for license scanning: some short license texts, and one-line notices for common licenses.

Any table with ``license_id`` and ``text`` columns, such as the SPDX license list, can replace or extend it.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, explode, inline, lit, struct

# Common names for each license, keyed by SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "AGPL-3.0-only": (
        "GNU Affero General Public License, version 3",
        "GNU AGPLv3",
        "AGPL-3.0",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPLv2", "GPL-2.0"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU GPLv3", "GPL-3.0"),
    "ISC": ("ISC License",),
    "LGPL-3.0-only": (
        "GNU Lesser General Public License, version 3",
        "GNU LGPLv3",
        "LGPL-3.0",
    ),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "Zlib": ("zlib License",),
}

# Notices follow the template: <subject> <verb> <article> <license name or identifier> <ending>.
_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
    "Text is",
)
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a", "the terms of the")
_ENDINGS = ("", "license")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for each notice, and for each bundled license with and without a title."""
    license_texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in files(__package__).joinpath("license_texts").iterdir()
    }
    entries = (
        struct(
            lit(license_id).alias("license_id"),
            lit([license_id, *names]).alias("names"),
            lit(license_texts.get(license_id)).cast("string").alias("body"),
        )
        for license_id, names in LICENSE_NAMES.items()
    )
    single_row_df = spark.range(1, numPartitions=1)
    names_df = single_row_df.select(inline(array(*entries))).withColumn(
        "name", explode("names")
    )
    name, body = col("name"), col("body")
    return (
        _expand_notice_template(names_df, _SUBJECTS, _VERBS, _ARTICLES, name, _ENDINGS)
        .union(
            _expand_notice_template(
                names_df, ("SPDX-License-Identifier:", "License:"), name
            )
        )
        .union(
            _expand_notice_template(
                names_df.filter(body.isNotNull()), ("", "The"), name, body
            )
        )
        .union(_expand_notice_template(names_df.filter(body.isNotNull()), body))
        .union(
            single_row_df.select(lit(ALL_RIGHTS_RESERVED), lit("All rights reserved."))
        )
    )


def _expand_notice_template(
    df: DataFrame, *parts: Column | tuple[str, ...]
) -> DataFrame:
    """Return every space-joined combination of ``parts``, treating each tuple as a set of alternatives."""
    for index, part in enumerate(parts):
        df = df.withColumn(
            f"part_{index}",
            explode(lit(list(part))) if isinstance(part, tuple) else part,
        )
    return df.select(
        "license_id", concat_ws(" ", *df.columns[-len(parts) :]).alias("text")
    )
