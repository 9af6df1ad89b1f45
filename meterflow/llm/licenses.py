"""Licences of files, by similarity to known notices and by directory.

Stretches of lines that speak of licensing are compared with notices of common
licences by the cosine of their TF-IDF vectors, and whole files with whole
licence texts.  A file that is such a text, or mostly such a stretch, is a
licence file, and covers the files below its directory that name
no licence themselves: each takes that of its nearest ancestor directory.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import functools
import operator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.staging import keep

#: Notices and opening words of common licences, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
#: Gives way to any licence that is stated as well.
RESERVED = "LicenseRef-All-Rights-Reserved"
MIN_SIMILARITY = 0.6
MIN_TEXT_SIMILARITY = 0.85
#: Share of its characters from which a file with a notice is a licence file.
LICENSE_FILE_SHARE = 0.5

_TOPICS = ("license", "licence", "permission", "permitted", "redistribut", "public domain", "rights reserved")
_WORD = r"[^\p{L}\p{N}]+"


def _topical(text: Column) -> Column:
    """Whether a text speaks of licensing; a plain search, as most texts don't."""
    spellings = {y for x in _TOPICS for y in (x[1:], x[1:].upper(), x.title()[1:])}
    return functools.reduce(operator.or_, (text.contains(x) for x in sorted(spellings)))


def _stretches(text: Column) -> Column:
    """Neighbouring lines that each speak of licensing, joined."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.when(_topical(x), x).otherwise(""))
    return F.filter(F.split(F.array_join(lines, "\n"), "\n\n+"), lambda x: F.trim(x) != "")


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _WORD), lambda x: x != "")


@functools.cache
def license_texts() -> tuple[tuple[str, str], ...]:
    """Whole texts of common licences, by SPDX identifier."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    texts = [(x.stem, x.read_text(encoding="utf-8")) for x in files]
    # The Affero licence is the GPL's text under its own name, but for a section.
    affero = dict(texts)["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    return (*texts, ("AGPL-3.0", affero))


def _term_weights(spark: SparkSession, known: tuple[tuple[str, str], ...]) -> DataFrame:
    """TF-IDF weights of the terms of known texts, each text of length 1."""
    rows = [(k, name, text) for k, (name, text) in enumerate(known)]
    terms = spark.createDataFrame(rows, "notice int, license string, text string")
    terms = terms.select("notice", "license", F.explode(_terms(F.col("text"))).alias("term"))
    counts = terms.groupBy("notice", "license", "term").agg(F.count("*").alias("times"))
    having = counts.groupBy("term").agg(F.count("*").alias("having"))
    weights = counts.join(having, "term").withColumn("rarity", _rarity(F.col("having"), len(known)))
    length = F.sqrt(F.sum((F.col("times") * F.col("rarity")) ** 2).over(Window.partitionBy("notice")))
    return weights.select("notice", "license", "term", "rarity", (F.col("times") * F.col("rarity") / length).alias("weight"))


def _rarity(having: Column, known: int) -> Column:
    return F.log((1 + known) / (1 + having)) + 1


def _closest(parts: DataFrame, known: tuple[tuple[str, str], ...], least: float) -> DataFrame:
    """The most similar known text of each ``part``, as ``best``, if similar enough."""
    counts = (
        parts.select("part", F.explode(_terms(F.col("text"))).alias("term"))
        .groupBy("part", "term")
        .agg(F.count("*").alias("times"))
    )
    weights = _term_weights(parts.sparkSession, known)
    rarity = weights.select("term", "rarity").distinct()
    own = F.col("times") * F.coalesce("rarity", _rarity(F.lit(0), len(known)))
    counts = counts.join(F.broadcast(rarity), "term", "left").withColumn("own", own)
    length = counts.groupBy("part").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("length"))
    closeness = (
        counts.join(F.broadcast(weights.select("term", "notice", "license", "weight")), "term")
        .groupBy("part", "notice", "license")
        .agg(F.sum(F.col("own") * F.col("weight")).alias("product"))
        .join(length, "part")
        .withColumn("similarity", F.col("product") / F.col("length"))
        .where(F.col("similarity") >= least)
    )
    return closeness.groupBy("part").agg(F.max(F.struct("similarity", "license")).alias("best"))


def find_notices(files: DataFrame) -> DataFrame:
    """The best notice in each file: ``path``, ``license``, ``similarity``, ``share`` and ``rank``.

    ``share`` is the notice's part of the file's characters.  Of a file's
    notices, the one with the highest ``rank`` counts: 2 for a whole licence
    text, 1 for a stated licence and 0 for reserved rights.  Files without a
    notice similar enough to a known one are left out.
    """
    text = F.col("text")
    stretch = F.explode_outer(_stretches(text)).alias("stretch")
    found = files.where(_topical(text)).select("path", F.length(text).alias("size"), stretch)
    # Kept, so that texts are read once; few files have a stretch.
    found = keep(found.where("stretch is not null").withColumn("part", F.xxhash64("stretch")), "license-lines")
    # Equal stretches are compared once, however many files hold them.
    distinct = found.groupBy("part").agg(F.min("stretch").alias("text"))
    named = found.join(_closest(distinct, NOTICES, MIN_SIMILARITY), "part").select(
        "path",
        "best",
        (F.length("stretch") / F.col("size")).alias("share"),
        (F.col("best.license") != RESERVED).cast("int").alias("rank"),
    )
    whole = keep(files.where(_topical(text)).select("path", "text", F.xxhash64("text").alias("part")), "license-files")
    same = _closest(whole.groupBy("part").agg(F.min("text").alias("text")), license_texts(), MIN_TEXT_SIMILARITY)
    whole = whole.join(same, "part").select("path", "best", F.lit(1.0).alias("share"), F.lit(2).alias("rank"))
    best = F.max(F.struct("rank", "best.similarity", "best.license", "share")).alias("best")
    return named.unionByName(whole).groupBy("path").agg(best).select("path", "best.*")


def scan_licenses(files: DataFrame) -> DataFrame:
    """Licence of every file: its own, or that of its nearest ancestor directory.

    ``files`` has ``path`` (parts joined by ``/``) and ``text``; its other
    columns are kept, but for ``license``, ``similarity`` and ``license_path``,
    which are the result: null if no licence was found, and ``license_path``
    names the file that states it.  A null text states none, a null path
    inherits none, and rows with equal paths share what any of them states.  If several licence
    files lie in one directory, the one most like a known notice counts.
    """
    files = files.drop("license", "similarity", "license_path")
    notices = keep(find_notices(files.where("path is not null").select("path", "text")), "licenses")
    folder = F.regexp_replace("path", "[^/]*$", "")
    rank = F.struct("rank", "similarity", "license", "path")
    covers = (
        notices.where(F.col("share") >= LICENSE_FILE_SHARE)
        .groupBy(folder.alias("ancestor"))
        .agg(F.max(rank).alias("cover"))
    )
    # Directories are resolved once each, not for every file in them.
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    levels = F.sequence(F.lit(1), F.size(F.split("folder", "/")))
    above = F.transform(levels, lambda n: F.array_join(F.slice(F.split("folder", "/"), 1, n - 1), "/"))
    above = F.transform(above, lambda x: F.when(x == "", x).otherwise(F.concat(x, F.lit("/"))))
    nearest = F.max(F.struct(F.length("ancestor").alias("depth"), "cover")).alias("nearest")
    inherited = folders.select("folder", F.explode(above).alias("ancestor")).join(covers, "ancestor")
    inherited = inherited.groupBy("folder").agg(nearest).select("folder", "nearest.cover")

    stated = notices.select("path", rank.alias("stated"))
    found = F.coalesce("stated", "cover")
    return (
        files.withColumn("folder", folder)
        .join(stated, "path", "left")
        .join(inherited, "folder", "left")
        .select(
            *files.columns,
            found["license"].alias("license"),
            found["similarity"].alias("similarity"),
            found["path"].alias("license_path"),
        )
    )
