"""Licences of files: from their own notices, or inherited from the directories above them.

Notices and licence files are compared with template texts by the cosine of sparse TF-IDF vectors,
and the nearest template names the licence. The terms are words and pairs of neighbouring words, in
which numbers only stand beside another word, so that ``license 2`` and ``license 3`` differ. Each
template also stands there without its version number, and the usual openings without a name:
such texts name no licence, and a notice of another version or an unknown licence is nearest to them.
A file without a notice of its own takes the licence of the nearest directory above it that holds a
licence file. Everything is expressed with DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.llm.lineage import saved

BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
               "provided that the following conditions are met: 1. Redistributions of source code must retain the above "
               "copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form "
               "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
               "documentation and/or other materials provided with the distribution. ")
BSD_ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                   "promote products derived from this software without specific prior written permission. ")
BSD_ADVERTISING = ("3. All advertising materials mentioning features or use of this software must display the following "
                   "acknowledgement: This product includes software developed by the organization. 4. ")
BSD_DISCLAIMER = 'This software is provided by the copyright holders and contributors "as is"'
#: Customary notices and texts of common licences.
TEMPLATES = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        'or substantial portions of the Software. The software is provided "as is", without warranty of any kind',
    ],
    "ISC": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        'The software is provided "as is" and the author disclaims all warranties with regard to this software',
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", BSD_OPENING + BSD_DISCLAIMER],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", BSD_OPENING + "3. " + BSD_ENDORSEMENT + BSD_DISCLAIMER],
    "BSD-4-Clause": ["BSD 4-Clause License", BSD_OPENING + BSD_ADVERTISING + BSD_ENDORSEMENT + BSD_DISCLAIMER],
    "MPL-2.0": [
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    ],
    "Unlicense": [
        "The Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
        "This is free and unencumbered software released into the public domain",
    ],
    "CC0-1.0": [
        "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "https://creativecommons.org/publicdomain/zero/1.0/",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work",
    ],
}
for _short, _title, _versions in (
        ("EPL", "Eclipse Public License", ("1.0", "2.0")),
        ("EUPL", "European Union Public Licence", ("1.1", "1.2")),
        ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
        ("GPL", "GNU General Public License", ("2.0", "3.0")),
        ("LGPL", "GNU Library General Public License", ("2.0",)),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
        ("AGPL", "GNU Affero General Public License", ("3.0",))):
    for _version in _versions:
        TEMPLATES[f"{_short}-{_version}"] = [
            f"{_title}, version {_version}", f"{_short} {_version}", f"version {_version} of the {_title}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{_title} as published by the Free Software Foundation, either version {_version} of the License, or (at "
            "your option) any later version"]
for _terms, _title in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_terms}-{_version}"] = [
            f"CC {_terms} {_version}", f"Creative Commons {_title} {_version} International License",
            f"https://creativecommons.org/licenses/{_terms.lower()}/{_version}/"]

#: How a notice leads up to a licence's short name or title.
OPENINGS = ("", "Licensed under ", "Licensed under the ", "Released under the ", "This work is licensed under the ",
            "SPDX-License-Identifier: ")
LONGEST_NAME = 70
#: Notices that name no licence.
UNNAMED = (*(opening + ending for opening in OPENINGS[1:] for ending in ("", "License")), "License", "All rights reserved",
           "Copyright notice", "public domain", "Creative Commons License", "GNU License", "Public License", "BSD License",
           "You should have received a copy of the License along with this program")

#: Words that make a passage a notice.
NOTICE = (r"(?i)licen[cs]e|copyright|permission (?:is|to use)|redistribut|public domain|creative ?commons|\bCC0|\bCC[ -]BY"
          r"|GPL|\bMPL|endorse or promote|provided (?:by [\w ]{1,60})?\W{0,3}as is")
#: Template vectors of up to so many entries (about 50 MB) are sent to every machine, larger ones joined.
BROADCAST_USES = 500_000
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.(txt|md))?$"


def template_texts() -> list[tuple[str | None, str]]:
    """Licence and text of every template; the licence is null for texts that name none."""
    named = [(license, opening + text) for license, texts in TEMPLATES.items() for text in [*texts, license]
             for opening in (OPENINGS if len(text) < LONGEST_NAME else OPENINGS[:1])]
    without_version = {re.sub(r"(?i)(\bversion |\bv\. )?\d+(\.\d+)*", " ", text) for _, text in named
                       if re.search(r"\d", text) and "Redistributions" not in text}
    return [*dict.fromkeys(named), *((None, text) for text in sorted(without_version | set(UNNAMED)))]


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(template_texts(), "license string, text string")


def directory(path: Column) -> Column:
    """The part before the last slash; empty at the top."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def terms(text: Column) -> Column:
    """The words of a text without its numbers, and its pairs of neighbouring words, numbers included.
    ``v2.0``, ``version 2`` and ``2`` are the same number."""
    plain = F.regexp_replace(F.lower(text), r"(?:\bversion|v\.?)\s*(?=\d)", " ")
    plain = F.regexp_replace(plain, r"(\d)\.0(?![.\d]*\d)", "$1")
    found = F.regexp_extract_all(plain, F.lit(r"\p{L}+|\d+(?:\.\d+)*"), F.lit(0))
    return bound(found, lambda words: F.concat(
        F.filter(words, lambda word: ~word.rlike(r"^\d")),
        F.array_compact(F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)))))


def term_counts(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``term`` and ``tf``, one plus the logarithm of how often the term stands in ``text``."""
    return (texts.select(key, F.explode(terms(F.col("text"))).alias("term")).groupBy(key, "term")
            .agg((1 + F.log(F.count("*"))).alias("tf")))


def notices(text: Column) -> Column:
    """The passages of ``text`` that speak of a licence: ``at`` and ``text``. Paragraphs in a row that
    do are one notice, which is listed whole and by paragraph, sentence and line, all with its number."""
    plain = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), r"(?m)^[ \t#*/;%!<>|-]+", "")
    marked = F.transform(F.split(plain, r"\n{2,}"), lambda part: F.when(part.rlike(NOTICE), part).otherwise("\f"))
    runs = F.filter(F.split(F.array_join(marked, "\n\n"), "\f"), lambda run: run.rlike(NOTICE))

    def parts(run: Column, at: Column) -> Column:
        pieces = F.concat(F.array(run), F.split(run, r"\n{2,}"), F.split(run, r"\n+"),
                          F.split(run, r"(?<=[.!?])\s+(?=\p{Lu})|\n{2,}"))
        return F.transform(F.array_distinct(F.filter(pieces, lambda piece: piece.rlike(NOTICE))),
                           lambda piece: F.struct(at.alias("at"), piece.alias("text")))

    return F.flatten(F.transform(runs, parts))


def template_vectors(templates: DataFrame) -> DataFrame:
    """``term``, ``idf`` and ``uses``: the templates that hold the term (``template``, a number, and
    ``license``) and its ``share`` of their unit vectors."""
    numbered = saved(templates.where("text IS NOT NULL").select("license", "text").distinct()
                     .withColumn("template", F.monotonically_increasing_id()))
    counts = term_counts(numbered, "template")
    size = numbered.agg(F.count("*").alias("size"))
    idf = (counts.groupBy("term").agg(F.count("*").alias("df")).crossJoin(F.broadcast(size))   # one row
           .select("term", (F.log((1 + F.col("size")) / (1 + F.col("df"))) + 1).alias("idf")))
    listed = counts.join(idf, "term").select("template", "term", "idf", (F.col("tf") * F.col("idf")).alias("weight"))
    norms = listed.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    use = F.struct("template", "license", (F.col("weight") / F.col("norm")).alias("share"))
    return saved(listed.join(norms, "template").join(numbered.select("template", "license"), "template")
                 .groupBy("term", "idf").agg(F.collect_list(use).alias("uses")))


def nearest_templates(passages: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """``passage``, ``license`` and ``score`` of each of ``passages`` (``passage``, a key, and ``text``)
    whose nearest template names a licence and has a cosine of at least ``threshold``. Of equally near
    templates one without a licence counts, then the first name. Term weights come from the templates; a
    term that none of them has weighs as little as one that all have.

    Passages are dealt out once, by key; all their sums are then made where they lie.
    """
    vectors = template_vectors(templates)
    uses = vectors.agg(F.coalesce(F.sum(F.size("uses")), F.lit(0))).first()[0]
    if uses <= BROADCAST_USES:
        vectors = F.broadcast(vectors)
    weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    # the passage is listed beside the templates as one of its own, whose product is its squared length
    itself = F.array(F.struct(F.lit(-1).cast("long").alias("template"), F.lit(None).cast("string").alias("license"), weight.alias("share")))
    products = (term_counts(passages.dropDuplicates(["passage"]), "passage").join(vectors, "term", "left")
                .select("passage", weight.alias("weight"), F.inline(F.concat(itself, F.coalesce("uses", F.array()))))
                .groupBy("passage", "template", "license").agg(F.sum(F.col("weight") * F.col("share")).alias("product")))
    other = F.col("template") >= 0
    nearest = F.min_by(F.when(other, F.struct("license", "product")),
                       F.when(other, F.struct(-F.round("product", 9), F.col("license"))))
    length = F.sqrt(F.max(F.when(~other, F.col("product"))))
    return (products.groupBy("passage").agg(nearest.alias("nearest"), length.alias("length"))
            .select("passage", "nearest.license", F.least(F.col("nearest.product") / F.col("length"), F.lit(1.0)).alias("score"))
            .where((F.col("score") >= threshold) & F.col("license").isNotNull()))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, *, threshold: float = 0.5,
                  path_column: str = "path", text_column: str = "text") -> DataFrame:
    """One row per path: ``license``, ``score`` and ``found_in``, the path of the file that states it.

    Notices may stand anywhere in a text and are read to their end. Each takes the licence of the
    nearest of ``templates`` (``license``, ``text``; a null licence marks texts that name none). The
    best notice of a file counts, in a licence file (``LICENSE``, ``COPYING``, ``NOTICE``) the first one, as full
    texts mention other licences further down. Without one, the licence file of the nearest directory
    upwards does, and without that all three columns are null. Rows with a null path are left out; rows
    that repeat a path are read as one file; a null text is empty; other columns are not read.
    """
    templates = default_templates(files.sparkSession) if templates is None else templates
    paths = files.select(F.col(path_column).alias("path"), F.col(text_column).alias("text")).where("path IS NOT NULL")
    is_license = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)
    said = saved(paths.where(F.col("text").rlike(NOTICE)).select("path", F.inline(notices(F.col("text"))))
                 .select("path", F.when(is_license, F.col("at")).otherwise(0).alias("at"), F.sha2("text", 256).alias("passage"), "text"))
    stated = (said.join(nearest_templates(said.select("passage", "text"), templates, threshold), "passage")
              .groupBy("path").agg(F.min_by(F.struct("license", "score"), F.struct("at", -F.col("score"), F.col("license")))
                                   .alias("own")))

    folders = (stated.where(is_license).groupBy(directory(F.col("path")).alias("above"))
               .agg(F.min_by(F.struct("own.license", "own.score", F.col("path").alias("found_in")), "path").alias("inherited")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = (paths.select(directory(F.col("path")).alias("directory")).distinct()
               .select("directory", F.explode(above).alias("at")).select("directory", "at.*")
               .join(folders, "above").groupBy("directory").agg(F.max_by("inherited", "depth").alias("inherited")))
    own = F.when(F.col("own").isNotNull(), F.struct("own.license", "own.score", F.col("path").alias("found_in")))
    return (paths.select("path").distinct().join(stated, "path", "left")
            .withColumn("directory", directory(F.col("path"))).join(nearest, "directory", "left")
            .select("path", F.coalesce(own, "inherited").alias("found")).select("path", "found.*"))
