"""Finds license notices in documents.

Every run of a few words is a window. MinHash values of its word pairs form bands, and a band
shared with a window of a template retrieves the template. The template counts as found when the
text around the window holds most of its word pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.native import blocks, with_positions, word_hashes

# Opening or characteristic sentences of common public licenses, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("LGPL", "licensed under the GNU Lesser General Public License"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]

# Titles that open the full texts, and the words in them that tell the license from its relatives.
TITLES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004", "Version 2.0"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991", "Version 2, June"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007", "GNU General Public License Version 3"),
    ("LGPL", "GNU Lesser General Public License Version 2.1, February 1999", "GNU Lesser General"),
    ("LGPL", "GNU Lesser General Public License Version 3, 29 June 2007", "GNU Lesser General"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", "GNU Affero General"),
    ("MPL-2.0", "Mozilla Public License Version 2.0", "Mozilla Public License"),
]

# Names by which short notices refer to a license. All words of the name have to be there.
NAMES = [
    ("Apache-2.0", ["the Apache License 2.0", "the Apache License, Version 2.0", "the Apache 2.0 license", "Apache 2.0"]),
    ("MIT", ["the MIT License", "an MIT License"]),
    ("BSD", ["the BSD License", "a BSD license", "a BSD-style license", "the BSD 2-Clause", "the BSD 3-Clause"]),
    ("ISC", ["the ISC License"]),
    ("GPL", ["the GNU General Public License", "the GNU GPL"]),
    *((f"GPL-{n}.0", [f"the GNU General Public License v{n}", f"the GNU General Public License, version {n}", f"the GNU GPL v{n}",
                      f"the GNU GPLv{n}", f"the GPL v{n}", f"the GPLv{n} license", f"the GPL-{n}.0"]) for n in (2, 3)),
    ("LGPL", ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL license"]),
    ("AGPL-3.0", ["the GNU Affero General Public License", "the GNU AGPL", "the AGPL license", "the AGPLv3 license"]),
    ("MPL-2.0", ["the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "the MPL 2.0", "MPL 2.0"]),
    *((f"CC-{short}-4.0", [f"CC {short} 4.0", f"the CC {short} 4.0", f"a CC {short} 4.0", f"Creative Commons {long} 4.0",
                           f"a Creative Commons {long} 4.0", f"the Creative Commons {long} 4.0"]) for short, long in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
    ("CC0-1.0", ["CC0 1.0", "the CC0 1.0", "Creative Commons Zero"]),
]
LEADS = ["licensed under", "released under", "distributed under", "available under", "published under", "terms of"]

# Words of a window and its MinHash bands. A window with the pairs of a template window always
# meets it; one that shares three of five pairs meets it with probability 1 - (1 - 0.6**2)**6 = 0.93,
# and an altered notice has several windows.
WINDOW = 5
BANDS = 6
ROWS = 2
MIN_CONTAINMENT = 0.8

GOLDEN = 0x9E3779B97F4A7C15


def templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``license``, ``text`` and the part of it that is ``required``."""
    notices = [(license, f"{lead} {name}", name) for license, names in NAMES for name in names for lead in LEADS]
    return spark.createDataFrame([*((*template, None) for template in TEMPLATES), *TITLES, *notices],
                                 "license string, text string, required string")


def pairs(words: Column) -> Column:
    """Hashes of neighbouring words, in order."""
    return F.when(F.size(words) > 1, F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                                lambda a, b: F.xxhash64(a, b))).otherwise(F.array().cast("array<bigint>"))


CONSTANTS = [((number + 1) * GOLDEN + (1 << 63)) % (1 << 64) - (1 << 63) for number in range(BANDS * ROWS)]


def with_bands(windows: DataFrame, hashes: str) -> DataFrame:
    """A row for each band of the windows whose first pair is at ``at``, with the band's ``key``.

    Each MinHash function orders the pairs' hashes by their exclusive-or with its own constant.
    Bands are rows, not columns, so the generated code stays small enough to be compiled.
    """
    def smallest(row: int) -> Column:
        return F.least(*(F.col(hashes)[F.col("at") + i].bitwiseXOR(F.col(f"band.c{row}")) for i in range(WINDOW - 1)))

    numbered = F.array(*(F.struct(F.lit(band).alias("number"), *(
        F.lit(CONSTANTS[band * ROWS + row]).cast("long").alias(f"c{row}") for row in range(ROWS))) for band in range(BANDS)))
    return windows.select("*", F.explode(numbered).alias("band")).withColumn(
        "key", F.xxhash64("band.number", *(smallest(row) for row in range(ROWS)))).drop("band")


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row for each document and license found in it.

    ``known`` has the columns ``license`` and ``text``; its texts need ``WINDOW`` words. With a column
    ``required``, a notice also has to hold all word pairs of that part, if it is not NULL. Returns
    the id, ``license``, ``first_word`` (from 0, where the first notice starts) and ``containment``
    (share of the template's word pairs). NULL and shorter texts hold none; rows that repeat an id
    are reported together.
    """
    required = F.col("required") if "required" in known.columns else F.lit(None).cast("string")
    marked = known.select("license", pairs(word_hashes(F.col("text"))).alias("template"), pairs(word_hashes(required)).alias("needed")).where(
        F.size("template") >= WINDOW - 1).distinct()
    keys = with_bands(with_positions(marked, "template", WINDOW - 1), "template").withColumnRenamed("at", "template_at")
    source = docs.select(F.col(id_col), pairs(word_hashes(F.col(text_col))).alias("pairs"))
    windows = with_bands(with_positions(source, "pairs", WINDOW - 1), "pairs")

    slack = F.ceil(F.size("template") * 0.1).cast("int")
    start = F.greatest(F.col("at") - F.col("template_at") - slack, F.lit(0))
    around = F.slice("pairs", start + 1, F.size("template") + 2 * slack)
    share = F.size(F.array_intersect("template", around)) / F.size(F.array_distinct("template"))
    # Alignments that match word for word tell best where the notice starts.
    aligned = F.get("pairs", F.col("at")) == F.get("template", F.col("template_at"))
    parts = [windows.join(block, "key").select(
        id_col, "license", F.greatest(F.col("at") - F.col("template_at"), F.lit(0)).alias("first_word"), aligned.alias("aligned"),
        F.when(F.size(F.array_except("needed", around)) == 0, share).alias("containment")).where(F.col("containment") >= min_containment) for block in blocks(keys, "license")]
    if not parts:
        return source.join(marked, F.lit(False)).select(id_col, "license", F.lit(0).alias("first_word"),
                                                        F.lit(0.0).alias("containment"))
    best = F.max(F.struct("containment", "aligned", (-F.col("first_word")).alias("before")))
    return reduce(DataFrame.unionByName, parts).groupBy(id_col, "license").agg(best.alias("best")).select(
        id_col, "license", (-F.col("best.before")).alias("first_word"), "best.containment")
