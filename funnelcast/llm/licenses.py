"""Licences of files, from their own notices or from the nearest directory that states one.

Lines and paragraphs of every file are compared with the notices that licences ask for, and
whole licence files with the full licence texts, by the cosine of TF-IDF weights.  Document
frequencies of all terms are counted over all files.  Years and holders of copyright lines are
left out first, as they differ from file to file.  A stretch can only come near a notice when
it shares some of the notice's rarest words, which leaves few stretches to weigh.  SPDX tags
are taken as they stand.

A licence file (LICENSE, LICENCE, COPYING or NOTICE, with any ending) speaks for its
directory.  Files without a notice of their own take the licence of the nearest directory
at or above theirs that has one, found by joining directories with their ancestors.
"""

from __future__ import annotations

import math
from collections import Counter
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.session import checkpointed

#: Notices as they stand in files, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("proprietary", "All rights reserved"),
    ("MIT", "MIT License"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *(
        (f"{short}-{version}", f"""This {work} is free software; you can redistribute it and/or modify it under the terms of the
        GNU {name} as published by the Free Software Foundation; either version {version.removesuffix(".0")} of the License, or
        (at your option) any later version.""")
        for short, name, versions in (
            ("GPL", "General Public License", ("2.0", "3.0")),
            ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
            ("AGPL", "Affero General Public License", ("3.0",)),
        )
        for version in versions
        for work in ("program", "library")
    ),
)
#: Licences whose whole text also stands at the head of files.
SHORT_TEXTS = ("MIT", "BSD-2-Clause", "BSD-3-Clause")
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)\b"
_SEPARATORS = r"[^a-z0-9]+"
_HOLDER = (
    r"(?im)\bcopyright[ \t]+(?:\(c\)|\u00a9|\d{4})[^\n]*?"
    r"(?=\ball rights reserved|\blicen[sc]ed under|\breleased under|\bthis |\bpermission is|\buse of this|$)"
)
_COMMENT_MARK = r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|--+|;+|%+|<!--)?[ \t]*"
_SPDX = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+)"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _SEPARATORS), lambda term: term != "")


def _notice_terms(notice: str) -> Counter:
    return Counter("".join(c if c.isascii() and c.isalnum() else " " for c in notice.lower()).split())


def licence_texts() -> list[tuple[str, str]]:
    """The full texts of licences by SPDX identifier."""
    folder = package_files("funnelcast.llm") / "licence_texts"
    return sorted((entry.name.removesuffix(".txt"), entry.read_text("utf-8")) for entry in folder.iterdir())


def _similar(stretches: DataFrame, templates: list[tuple[str, Counter]], frequencies: DataFrame, weight: dict, total: int, threshold: float) -> DataFrame:
    """The best template with cosine of at least ``threshold`` for the ``key`` of each ``stretch``."""
    rows = []
    for number, (licence, terms) in enumerate(templates):
        norm = math.sqrt(sum((n * weight[term]) ** 2 for term, n in terms.items()))
        rows += [(number, licence, term, n * weight[term] / norm) for term, n in terms.items()]
    schema = "template int, licence string, term string, template_weight double"
    template_weights = F.broadcast(stretches.sparkSession.createDataFrame(rows, schema))
    # Equal stretches are weighed once, and only their keys move with the terms.
    weighed = (
        stretches.dropDuplicates(["key"])
        .select("key", F.explode(_terms(F.col("stretch"))).alias("term"))
        .groupBy("key", "term")
        .agg(F.count("*").alias("n"))
        .join(frequencies, "term", "left")
        .withColumn("weight", F.col("n") * (1 + F.log(F.lit(1.0 + total) / (1 + F.coalesce("files", F.lit(0))))))
    )
    norms = weighed.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return (
        weighed.join(template_weights, "term")
        .groupBy("key", "template", "licence")
        .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("dot"))
        .join(norms, "key")
        .select("key", _match(F.col("licence"), F.col("dot") / F.col("norm")))
        .where(F.col("match.similarity") >= threshold)
        .groupBy("key")
        .agg(F.max("match").alias("match"))
    )


def _match(licence: Column, similarity: Column) -> Column:
    """Matches in order: reserved rights stand beside many licences, so they only speak where nothing else does."""
    return F.struct((licence != "proprietary").alias("grants"), similarity.alias("similarity"), licence.alias("licence")).alias("match")


def notice_lines(files: DataFrame, threshold: float = 0.8, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """The best licence of each file (``path``, ``text``) with cosine of at least ``threshold``: ``path, licence, similarity``."""
    full = licence_texts()
    whole = [(licence, _notice_terms(text)) for licence, text in full]
    # The paragraphs that grant permission tell short licences apart.
    short = [(licence, part) for licence, text in full if licence in SHORT_TEXTS for part in text.split("\n\n") if "ermi" in part]
    counted = [(licence, _notice_terms(notice)) for licence, notice in (*notices, *short)]
    vocabulary = sorted({term for _, terms in counted + whole for term in terms})
    texts = files.select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    frequencies = checkpointed(
        texts.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("files"))
    )
    known = dict(frequencies.where(F.col("term").isin(vocabulary)).collect())
    total = files.count()
    weight = {term: 1 + math.log((1 + total) / (1 + known.get(term, 0))) for term in vocabulary}
    telling = set()
    for _, terms in counted:
        squares = {term: (n * weight[term]) ** 2 for term, n in terms.items()}
        # Without any of its rarest terms, what is left of the notice cannot reach the threshold.
        left = norm = sum(squares.values())
        for term in sorted(squares, key=lambda term: known.get(term, 0)):
            if left < threshold**2 * norm:
                break
            telling.add(term)
            left -= squares[term]

    def tells(text: Column) -> Column:
        return F.arrays_overlap(_terms(text), F.array(*map(F.lit, sorted(telling))))

    plain = F.regexp_replace(F.regexp_replace("text", _COMMENT_MARK, ""), _HOLDER, "")
    stretches = (
        texts.where(tells(F.col("text")))
        .select("path", plain.alias("text"))
        .select("path", F.explode(F.array_union(F.split("text", r"\n"), F.split("text", r"\n\s*\n"))).alias("stretch"))
        .where(tells(F.col("stretch")))
    )
    licence_files = texts.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)).select("path", plain.alias("stretch"))
    tagged = texts.select("path", F.regexp_extract("text", _SPDX, 1).alias("licence")).where("licence != ''")
    found = tagged.select("path", _match(F.col("licence"), F.lit(1.0)))
    for part, templates in ((stretches, counted), (licence_files, whole)):
        part = checkpointed(part.withColumn("key", F.unhex(F.md5("stretch"))))
        best = _similar(part, templates, frequencies, weight, total, threshold)
        found = found.unionByName(part.join(best, "key").select("path", "match"))
    return found.groupBy("path").agg(F.max("match").alias("match")).select("path", "match.licence", "match.similarity")


def _directory(path: Column) -> Column:
    """The directory part of a path without the last slash; the root is empty."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The licence of every file (``path``, ``text``).

    Returns ``path``, ``licence`` (null where none applies), ``similarity`` of the notice it rests
    on, and ``stated_in``: the file's own path or the directory it inherits from.  Of several
    licence files in a directory the closest match speaks.  Null paths can only have notices
    of their own and share the best one; null and empty texts have none.
    """
    files = files.select(F.coalesce("path", F.lit("")).alias("path"), "text")
    own = checkpointed(notice_lines(files, threshold))
    stated = (
        own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
        .groupBy(_directory(F.col("path")).alias("above"))
        .agg(F.max(F.struct("similarity", "licence")).alias("match"))
    )
    directories = files.select(_directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(stated, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("match", "above"), F.length("above")).alias("from"))
    )
    return (
        files.select("path", _directory(F.col("path")).alias("directory"))
        .join(own, "path", "left")
        .join(inherited, "directory", "left")
        .select(
            "path",
            F.coalesce("licence", "from.match.licence").alias("licence"),
            F.coalesce("similarity", "from.match.similarity").alias("similarity"),
            F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("stated_in"),
        )
    )
