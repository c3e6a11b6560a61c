"""License notices in texts, retrieved by MinHash and verified by containment.

A notice is a set of three-word shingles. Templates are grouped by size
class; for a class of up to ``c`` shingles, a text is cut into windows of
``1.5 c`` shingles every ``c / 2``, so any notice of the class lies whole in
one window and makes up at least a third of it. One MinHash value is one band:
with :func:`bands_needed` bands, a window that holds a notice shares a band
with its template but once in ten thousand times. What the bands retrieve is
verified exactly: the share of the template's shingles found in the window.
Shingles with a number or the name of a license must all be there, since they
tell versions and families apart. Where notices overlap in a text, the one
with the most shingles found counts. ``SPDX-License-Identifier`` lines name
their licenses and are read as they are.

Windows without any template shingle cannot hold a notice and are left out
first. All steps are built-in column functions and one join with the table of
templates, which is given as a Python list and small enough to broadcast.

A text that is null or has under three words holds no notice. Equal texts with
one document id count once; other texts with that id, or without one, have rows
of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import let, shingles, words

SHINGLE_WORDS = 3
CONTAINMENT = 0.8
LEAST_SHARE = 1 / 3
MISSED = 1e-4

_TELLING = r"\d|\b(gnu|apache|mozilla|eclipse|boost|creative|attribution\S*|cc|mit|bsd|isc)\b"
_SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"

# Usual one-line notices and the opening of the usual long ones.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("Apache-1.1", "The Apache Software License, Version 1.1"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-3.0", "Creative Commons Attribution-ShareAlike 3.0 Unported"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("EPL-1.0", "under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
for _name, _family, _versions in [
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
]:
    _terms = f"you can redistribute it and/or modify it under the terms of the {_family} as published by the Free Software Foundation"
    NOTICES.append((_name, _terms))
    for _version in _versions:
        _full = f"{_name}-{_version if '.' in _version else _version + '.0'}"
        NOTICES += [
            (_full, f"licensed under the {_family}, version {_version}."),
            (_full, f"licensed under the {_family} v{_version}"),
            (_full, f"licensed under the {_family} v{_version}.0"),
            (_full, f"{_terms}, either version {_version} of the License"),
            (_full, f"{_terms}, version {_version} of the License"),
        ]


def bands_needed(similarity: float = LEAST_SHARE, missed: float = MISSED) -> int:
    """Bands of one value each, so that sets of this similarity share none at most ``missed`` of the time."""
    return math.ceil(math.log(missed) / math.log(1 - similarity))


def _words(text: Column) -> Column:
    """Words without case and closing punctuation."""
    return words(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[.,;:!?()\"']+(?=\s|$)|(?<=\s)[(\"']+", ""))


def _hashes(text: Column) -> Column:
    return shingles(_words(text), SHINGLE_WORDS)


def _telling(notice: Column) -> Column:
    """The shingles of a notice that hold a number or the name of a license."""

    def told(word_list: Column) -> Column:
        def of(h: Column, i: Column) -> Column:
            return F.when(F.array_join(F.slice(word_list, i + 1, SHINGLE_WORDS), " ").rlike(_TELLING), h)

        return F.array_compact(F.transform(shingles(word_list, SHINGLE_WORDS), of))

    return let(_words(notice), told)


def _best(places: Column) -> Column:
    """Notices that no better one overlaps."""

    def beaten(p: Column) -> Column:
        return F.exists(places, lambda o: (o["begin"] <= p["end"]) & (p["begin"] <= o["end"]) & (o["found"] > p["found"]))

    return F.filter(places, lambda p: ~beaten(p))


def _identifiers(docs: DataFrame) -> DataFrame:
    """Licenses named by SPDX lines, in the columns of :func:`find_licenses` and with the hash of the text."""
    lines = docs.where(F.col("text").contains("SPDX-License-Identifier:")).select(
        "doc_id", "text", F.explode(F.regexp_extract_all("text", F.lit(_SPDX), 1)).alias("line")
    )
    names = F.split(F.regexp_replace("line", r"[()]|\s+WITH\s+[\w.+-]+", ""), r"\s+(AND|OR)\s+")
    before = F.expr("substring_index(text, line, 1)")
    return lines.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.explode(names).alias("license"),
        F.lit(1.0).alias("containment"),
        F.greatest(F.size(words(before)) - 1, F.lit(0)).alias("first_word"),
    ).withColumn("license", F.regexp_replace("license", r"(-only|-or-later|\+)$", ""))


def _bands(hashes: Column) -> Column:
    """The MinHash value of every band, with the band's number mixed in."""
    numbers = F.sequence(F.lit(1), F.lit(bands_needed()))
    return F.transform(numbers, lambda k: F.xxhash64(k, F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, k)))))


def find_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """``doc_id, license, containment, first_word``: every license whose notice a text holds.

    ``notices`` lists name and text. ``first_word`` is where the earliest
    window with the notice begins.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(notices, "license string, notice string").select(
        "license", F.array_distinct(_hashes(F.col("notice"))).alias("template"), _telling(F.col("notice")).alias("telling")
    )
    known = templates.collect()
    sizes = sorted({1 << max(2, math.ceil(math.log2(len(r.template)))) for r in known})
    every = sorted({h for r in known for h in r.template})
    some = F.split(F.lit(",".join(map(str, every))), ",").cast("array<bigint>")

    size_class = F.greatest(F.lit(4), F.pow(2, F.ceil(F.log2(F.size("template")))).cast("int"))
    keyed = templates.select("license", "template", "telling", size_class.alias("class"), F.explode(_bands(F.col("template"))).alias("band"))

    def windows_of(hashes: Column, c: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - 1, F.lit(0)), F.lit(c // 2))
        return F.transform(
            starts,
            lambda start: F.struct(
                F.lit(c).alias("class"),
                start.alias("first_word"),
                F.slice(hashes, start + 1, F.lit(c * 3 // 2)).alias("window"),
            ),
        )

    def windows(hashes: Column) -> Column:
        cut = F.concat(*[windows_of(hashes, c) for c in sizes])
        return F.filter(cut, lambda w: F.arrays_overlap(w["window"], some))

    document = ["doc_id", "text_hash"]
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _hashes(F.col("text")).alias("hashes")).where(F.arrays_overlap("hashes", some))
    held = hashed.select(*document, F.explode(let(F.col("hashes"), windows)).alias("w")).select(*document, "w.*")
    retrieved = held.select("*", F.explode(_bands(F.col("window"))).alias("band")).join(F.broadcast(keyed), ["class", "band"])
    found = F.size(F.array_intersect("template", "window"))
    verified = retrieved.withColumn("found", found).where(
        (F.col("found") >= containment * F.size("template")) & (F.size(F.array_except("telling", "window")) == 0)
    )
    hits = F.filter(F.transform("window", lambda h, i: F.when(F.array_contains("template", h), i)), lambda i: i.isNotNull())
    place = F.struct(
        "license",
        "found",
        (F.col("found") / F.size("template")).alias("share"),
        "first_word",
        (F.col("first_word") + F.array_min(hits)).alias("begin"),
        (F.col("first_word") + F.array_max(hits)).alias("end"),
    )
    places = verified.select(*document, place.alias("p")).groupBy(*document).agg(F.collect_set("p").alias("places"))
    best = places.select(*document, F.explode(let(F.col("places"), _best)).alias("p"))
    noticed = best.select(*document, "p.license", F.col("p.share").alias("containment"), "p.first_word")
    return (
        noticed.union(_identifiers(docs))
        .groupBy(*document, "license")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
        .drop("text_hash")
    )
