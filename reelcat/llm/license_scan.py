"""Licence notices in documents, found with Spark's own functions.

Every text is cut into windows of four three-word shingles that start every
two shingles. The MinHash values of a window, bands of one row each, are looked up among
those of the licence templates. Some window holds any three shingles in a row, so the shortest
notice has a similarity of 3/4 or more with a window and is found with a probability of
1 - (1/4)^BANDS, or 0.9999; longer ones more surely. Templates found this way are
then verified: the share of their shingles that the document has must
reach ``LEAST_CONTAINMENT``. A sentence that variants of a licence share says nothing
where a clause of another variant is found. SPDX tags are read as they stand.

Words are runs of ASCII letters and digits in lower-cased text. Null and empty
texts, and texts of fewer than three words, have no licence. Each document is
judged on its own in one pass without a shuffle.
"""

import random

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelcat.session import read_table

SHINGLE = 3
WINDOW = 4
STEP = 2
BANDS = 7
LEAST_CONTAINMENT = 0.9

BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_NAMES = "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
# Sentences that variants share, and the variants that have a clause of their own to be known by
SHARED = {BSD_OPENING: ["BSD-2-Clause", "BSD-4-Clause"], BSD_NAMES: ["BSD-4-Clause"]}

# SPDX identifier, name, version, and date in the heading of the licence text
GNU_LICENSES = [
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
GNU_NOTICES = [
    "terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License",
    "terms of the GNU {name} Public License as published by the Free Software Foundation, version {version} of the License",
    "terms of the GNU {name} Public License version {version} as published by the Free Software Foundation",
    "GNU {name} Public License Version {version}, {date}",
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard notices, headings and telling clauses of common licences, by SPDX identifier
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", BSD_OPENING),
    ("BSD-3-Clause", BSD_NAMES),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((spdx, notice.format(name=name, version=version, date=date)) for spdx, name, version, date in GNU_LICENSES for notice in GNU_NOTICES),
    *((f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International") for code, name in CREATIVE_COMMONS.items()),
]

SPDX_TAG = r"(?i:SPDX-License-Identifier):[ \t]*(\(*[\w.+-]*\w\+?\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*\w\+?\)*)*)"


def _shingles(texts: DataFrame, text: str) -> DataFrame:
    """Adds ``words`` and ``shingles``, the hash of each three words in a row."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"), "")
    first = F.slice("words", 1, F.greatest(F.size("words") - (SHINGLE - 1), F.lit(0)))
    following = lambda i: [F.get("words", i + step) for step in range(1, SHINGLE)]
    return texts.withColumn("words", words).withColumn("shingles", F.transform(first, lambda word, i: F.xxhash64(word, *following(i))))


def _with_keys(table: DataFrame, step: int) -> DataFrame:
    """Adds ``keys``: for each window and band, the smallest shingle hash after flipping the band's bits."""
    chance = random.Random(1)
    flips = [chance.getrandbits(63) for _ in range(BANDS)]
    names = [f"s{place}" for place in range(WINDOW)]
    starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size("shingles") - 1, F.lit(0))), lambda i: i % step == 0)
    # A window goes on over the end of the text only if the text has just one
    whole = F.filter(starts, lambda i: (i == 0) | (i + (WINDOW - step) < F.size("shingles")))
    windows = F.transform(whole, lambda i: F.struct(*(F.get("shingles", i + place).alias(name) for place, name in enumerate(names))))
    table = table.withColumn("windows", windows)
    smallest = lambda w: F.array(*(F.least(*(w[name].bitwiseXOR(F.lit(flip)) for name in names)) for flip in flips))
    return table.withColumn("keys", F.flatten(F.transform("windows", smallest))).drop("windows")


def _templates(spark: SparkSession, notices: list[tuple[str, str]]) -> list[Row]:
    """Of each notice, the ``license``, its ``shingles``, and the ``keys`` of all its windows."""
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in notices))
    table = _shingles(spark.range(1).select(F.inline(rows)), "text")
    return _with_keys(table, 1).select("license", "shingles", F.array_distinct("keys").alias("keys")).collect()


def _constant(numbers: list[int]) -> Column:
    """An array of numbers, made from one text so that the query plan stays small."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<long>")


def _tagged(text: Column) -> Column:
    """The identifiers in the SPDX tags of a text, without exceptions and without what they say of later versions."""
    names = lambda tag: F.split(F.regexp_replace(tag, r"[ \t]+WITH[ \t]+[\w.+-]+|[()]", ""), r"[ \t]+(?:AND|OR)[ \t]+")
    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_TAG), 1), names))
    return F.array_except(F.transform(found, lambda name: F.regexp_replace(name, r"(-only|-or-later|\+)$", "")), F.array(F.lit("NONE"), F.lit("NOASSERTION")))


def find_licenses(documents: DataFrame, document_id: str = "doc_id", text: str = "text", notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The id of each document and the ``licenses`` of which it has a notice, in alphabetical order."""
    templates = _templates(documents.sparkSession, notices)
    table = _shingles(documents.select(F.col(document_id).alias("id"), F.col(text).alias("text")), "text")
    table = table.select("id", "shingles", _tagged(F.coalesce("text", F.lit(""))).alias("tagged"))
    known = sorted({key for t in templates for key in t["keys"]})
    table = _with_keys(table, STEP).select("id", "shingles", "tagged", F.array_intersect("keys", _constant(known)).alias("found"))
    others = [F.array(*map(F.lit, SHARED.get(notice, []))).cast("array<string>").alias("others") for _, notice in notices]
    constants = F.array(*(F.struct(F.lit(t["license"]).alias("license"), *(_constant(t[name]).alias(name) for name in ("shingles", "keys")), o) for t, o in zip(templates, others, strict=True)))
    contained = lambda t: F.size(F.array_intersect(t["shingles"], "shingles")) >= LEAST_CONTAINMENT * F.size(F.array_distinct(t["shingles"]))
    matched = F.transform(F.filter(constants, lambda t: F.arrays_overlap(t["keys"], "found") & contained(t)), lambda t: F.struct(t["license"], t["others"]))
    table = table.select("id", "tagged", F.when(F.size("found") > 0, matched).otherwise(F.array()).alias("matched"))
    telling = F.filter("matched", lambda t: ~F.arrays_overlap(t["others"], F.col("matched.license")))
    licenses = F.array_sort(F.array_union(F.transform(telling, lambda t: t["license"]), "tagged"))
    return table.select(F.col("id").alias(document_id), licenses.alias("licenses"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences named in each document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
