"""Licences of files: notices found by TF-IDF cosine, and inheritance from directories.

Every line and every paragraph (its lines joined) of every file is compared with the licence
templates. A passage can only come near a template if it holds one of the template's telling words,
so the others are passed over by one pattern. Templates stand for a licence in all its versions; the
version is read from the passage. A file without a notice takes the licence of the nearest directory
above it that has a licence file. All steps are Spark SQL functions and joins.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkpost.operators.joins import join_lookup
from checkpost.session import new_table_path

_GNU = [("GPL", "GNU General Public License", "program"), ("LGPL", "GNU Lesser General Public License", "library"),
        ("AGPL", "GNU Affero General Public License", "program")]
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Notices, headers and headings by which files declare a licence. Numbers in them are not compared.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
            "so, subject to the following conditions:"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Licensed under the BSD 3-Clause License."),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met:"),
    ("Apache-*", "Licensed under the Apache License, Version 2.0."),
    ("Apache-*", "Apache License Version 2.0, January 2004"),
    ("Apache-*", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-*", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
                 "You may obtain a copy of the License at"),
    ("MPL-*", "Mozilla Public License Version 2.0"),
    ("MPL-*", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
              "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-*", "Eclipse Public License - v 2.0"),
    ("EPL-*", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("BSL-*", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-*", "Creative Commons Zero v1.0 Universal"),
    ("proprietary", "All rights reserved."),
    *[(f"{short}-*", f"Distributed under the terms of the GNU {short} v3") for short in ("GPL", "LGPL", "AGPL")],
    *[(f"{short}-*", text) for short, name, kind in _GNU for text in (
        f"This work is licensed under the {name}, version 3.", f"{name} Version 3",
        f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version.")],
    *[(f"CC-{short}-*", text) for short, name in _CC.items() for text in (
        f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.")],
]
# Words that make another licence of an otherwise equal notice: a passage must have those of the template and no others.
TELLING_APART = ["affero", "lesser", "nc", "nd", "noncommercial", "noderivatives", "sa", "sharealike"]
_VERSION = (r"\b(?:version|v|licen[cs]e|[al]?gpl|mpl|apache|by|sa|nc|nd|attribution|sharealike|noncommercial|noderivatives)"
            r"[\s,:.(v-]*([0-9]+(?:\.[0-9]+)?)")
THRESHOLD = 0.7

# A tag names its licence outright.
SPDX_TAG = r"SPDX-License-Identifier:\s*\(?"
LICENSE_FILES = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"

_WORD = "[a-z][a-z]+"
# Words of any prose, which say nothing about a licence and are not compared.
_COMMON = set("above all and any appear are as at be by can code conditions copy do either file files following for form free from if in including "
              "into is it later may met not of one or person persons so subject that the this to under use was whom with without work you your".split())


def _weights(templates: list[tuple[str, str]]) -> tuple[dict[str, float], list[dict[str, float]]]:
    """Inverse document frequency of the templates' words, and each template's unit vector."""
    counts = [Counter(w for w in re.findall(_WORD, text.lower()) if w not in _COMMON) for _, text in templates]
    seen = Counter(word for words in counts for word in words)
    idf = {word: 1 + math.log(len(templates) / n) for word, n in seen.items()}
    vectors = []
    for words in counts:
        norm = math.sqrt(sum((n * idf[word]) ** 2 for word, n in words.items()))
        vectors.append({word: n * idf[word] / norm for word, n in words.items()})
    return idf, vectors


def _telling_words(vectors: list[dict[str, float]], threshold: float) -> set[str]:
    """Words of which a line must hold one to reach the threshold with any template.

    Without a template's telling words, the rest of its unit vector is shorter than the threshold.
    """
    telling = set()
    for vector in vectors:
        rest = 1.0
        for word, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if rest < threshold**2:
                break
            telling.add(word)
            rest -= weight**2
    return telling


def _order(license: Column, score: Column) -> Column:
    """Smallest for the licence to report: versions come before bare names, and reserved rights count where no licence is granted."""
    bare = sorted({name.removesuffix("-*") for name, _ in TEMPLATES if name.endswith("-*")})
    return F.struct(F.when(license == "proprietary", 2).when(license.isin(bare), 1).otherwise(0).alias("last"), (-score).alias("order"), license.alias("license"))


def _without_owner(line: Column) -> Column:
    """A line without who holds its reserved rights, which does not matter."""
    reserved = "all rights reserved"
    owner = F.substring_index(line, reserved, 1)
    return F.when(line.contains(reserved), F.concat(F.regexp_replace(owner, r"(?s)(?:copyright|\(c\)|©).*", ""), F.substr(line, F.length(owner) + 1))).otherwise(line)


def find_notices(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Licence, score and path of every file with a notice; of several the best, then the first by name.

    A * in a template's name stands for the version that the notice names; without one it is left out.
    """
    spark = files.sparkSession
    idf, vectors = _weights(templates)
    telling = rf"(?<![a-z])({'|'.join(sorted(_telling_words(vectors, threshold)))})(?![a-z])"
    text = F.lower("text")
    # the conditions tell the BSD licences apart; the bare notice is that of the usual one
    clauses = F.when(text.rlike(r"advertising\s+materials"), "4").when(text.rlike(r"neither\s+the\s+names?"), "3").when(
        text.rlike(r"redistributions\s+in\s+binary\s+form"), "2").otherwise("3")
    plain = F.array_join(F.transform(F.split(text, "\n"), _without_owner), "\n")
    passages = files.filter(text.rlike(telling)).select("path", clauses.alias("clauses"), plain.alias("text")).select(
        "path", "clauses", F.explode(F.array_union(F.split("text", "\n"), F.split("text", r"\n[^\p{L}\p{N}\n]*(?=\n)"))).alias("passage"))
    passages = passages.filter(F.col("passage").rlike(telling)).withColumn("key", F.xxhash64("passage"))

    # Most passages are prose with one telling word. A row per word is made only of those whose words
    # of the templates can outweigh the others, and once for equal passages.
    other = 1 + math.log(len(templates) + 1)  # words of no template are as rare as can be
    counts = F.filter(F.split("passage", "[^a-z]+"), lambda word: (F.length(word) > 1) & ~word.isin(sorted(_COMMON)))
    strangers = F.size(F.filter("words", lambda word: ~word.isin(sorted(idf))))
    largest = (F.size("words") - strangers) * max(idf.values())
    possible = strangers * other**2 <= (1 / threshold**2 - 1) * largest * largest
    words = passages.select("key", counts.alias("words")).filter(possible).dropDuplicates(["key"]).select("key", F.explode("words").alias("word"))
    vocabulary = spark.createDataFrame(
        [(word, weight, [(i, v[word]) for i, v in enumerate(vectors) if word in v]) for word, weight in idf.items()],
        "word string, idf double, of array<struct<template:int,part:double>>")
    counted = words.groupBy("key", "word").count().join(F.broadcast(vocabulary), "word", "left")
    counted = counted.select("key", "of", (F.col("count") * F.coalesce("idf", F.lit(other))).alias("weight"))
    own = F.array(F.struct(F.lit(-1).alias("template"), F.col("weight").alias("part")))
    parts = counted.select("key", "weight", F.explode(F.when(F.col("of").isNull(), own).otherwise(F.concat(own, "of"))).alias("of"))
    sums = parts.groupBy("key", "of.template").agg(F.sum(F.col("weight") * F.col("of.part")).alias("sum"))
    sums = sums.groupBy("key").agg(F.sum(F.when(F.col("template") < 0, F.col("sum"))).alias("square"), F.collect_list(F.struct("template", "sum")).alias("all"))
    near = F.filter("all", lambda x: (x["template"] >= 0) & (x["sum"] >= threshold * F.sqrt("square")))
    path = new_table_path(spark, "license_passages")
    sums.select("key", F.transform(near, lambda x: F.struct(x["template"].alias("template"), (x["sum"] / F.sqrt("square")).alias("score"))).alias(
        "near")).filter(F.size("near") > 0).write.parquet(path)
    matches = spark.read.schema("key long, near array<struct<template:int,score:double>>").parquet(path)

    apart = [[word for word in TELLING_APART if word in vector] for vector in vectors]
    names = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(" ".join(a)).alias("apart")) for (name, _), a in zip(templates, apart, strict=True)])
    found = join_lookup(passages, matches, "key", "inner").select("path", "clauses", "passage", F.explode("near").alias("s"))
    found = found.select("path", "clauses", "passage", "s.score", F.element_at(names, F.col("s.template") + 1).alias("of"))
    has = F.array_join(F.array_intersect(F.array(*map(F.lit, TELLING_APART)), F.regexp_extract_all("passage", F.lit(f"({_WORD})"), 1)), " ")
    version = F.regexp_extract("passage", _VERSION, 1)
    version = F.when(version == "", "").when(version.contains("."), F.concat(F.lit("-"), version)).otherwise(F.concat(F.lit("-"), version, F.lit(".0")))
    named = F.regexp_extract("passage", r"\b([234])[- ]clause", 1)
    license = F.when(F.col("of.name") == "BSD", F.concat(F.lit("BSD-"), F.when(named != "", named).otherwise(F.col("clauses")), F.lit("-Clause")))
    license = license.otherwise(F.replace("of.name", F.lit("-*"), version))
    best = found.filter(has == F.col("of.apart")).select("path", license.alias("license"), F.round("score", 9).alias("score"))
    tag = F.regexp_extract("text", rf"{SPDX_TAG}([A-Za-z0-9.+-]+)", 1)
    best = best.union(files.select("path", tag.alias("license"), F.lit(1.0).alias("score")).filter("license != ''"))
    return best.groupBy("path").agg(F.min(_order(F.col("license"), F.col("score"))).alias("s")).select("path", "s.license", (-F.col("s.order")).alias("score"))


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``files`` (path, text): path, license, its ``score`` and the path it ``comes_from``.

    A file's own notice counts first, then the licence file of its directory or the nearest one above.
    Where neither exists, and for NULL paths, all three are NULL. Repeated paths share their notices;
    a directory with several licence files takes the best match. Other columns are ignored.
    """
    spark = files.sparkSession
    files = files.select("path", "text")
    found, inherited = new_table_path(spark, "license_notices"), new_table_path(spark, "license_directories")
    find_notices(files.filter("path is not null"), templates, threshold).write.parquet(found)
    notices = spark.read.schema("path string, license string, score double").parquet(found)
    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    name = F.regexp_extract("path", "([^/]*)$", 1)
    declared = notices.filter(name.rlike(LICENSE_FILES)).groupBy(folder(F.col("path")).alias("above")).agg(
        F.min(F.struct(_order(F.col("license"), F.col("score")).alias("by"), "path")).alias("of"))
    # each directory once, with all directories above it, the root as an empty name
    folders = files.filter("path is not null").select(folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(declared, "above")
    nearest.groupBy("folder").agg(F.max_by(F.struct("of.by.license", (-F.col("of.by.order")).alias("score"), "of.path"), F.length("above")).alias("from_folder")).write.parquet(inherited)
    folders = spark.read.schema("folder string, from_folder struct<license:string,score:double,path:string>").parquet(inherited)
    own = notices.select("path", F.struct("license", "score", "path").alias("own"))
    joined = join_lookup(join_lookup(files.select("path", folder(F.col("path")).alias("folder")), own, "path"), folders, "folder")
    best = F.coalesce("own", "from_folder")
    return joined.select("path", best["license"].alias("license"), best["score"].alias("score"), best["path"].alias("comes_from"))
