"""Licences of files: declared in their own text, or inherited from the nearest directory.

Lines, paragraphs and runs of paragraphs that speak of a licence are compared with the notices below
and the texts in ``license_texts`` by the cosine of their TF-IDF vectors; of a licence file, so is the
whole text.  A file without a licence of its own takes that of the licence file in its own directory,
or else in the nearest one above, found by joining directory paths.

A notice below the similarity counts as none.  If a file has several notices, the best match wins,
then the licence that comes first in the alphabet; so do several licence files in one directory.
A null or empty text declares nothing; a null path has no directory.
"""

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.session import materialize

SIMILARITY = 0.6

#: Notices by which works declare common licences, and the standard headers of source files.
NOTICES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-2-Clause": ["Released under the 2-Clause BSD License."],
    "BSD-3-Clause": ["Released under the BSD License.", "Released under the 3-Clause BSD License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which "
        "is available at https://www.eclipse.org/legal/epl-2.0/"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later "
        "version."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version."],
    "ISC": ["Released under the ISC License."],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any "
        "later version."],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any "
        "later version."],
    "MIT": ["Released under the MIT License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}

#: What a line or paragraph must contain to be compared.
SPEAKS = r"(?i)licen[cs]e|redistribution|permission (is hereby|to use)|free software|unencumbered"
#: What the other paragraphs of a licence in a file's header speak of.
CONDITIONS = SPEAKS + "|copyright|redistribut|endorse|warrant|permission notice"
#: Lines without a letter or digit part paragraphs, in comments too.
_BETWEEN = r"\n[^\p{L}\p{N}\n]*\n"
#: File names that hold the licence of their directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][a-z0-9.-]+)?$"


def templates() -> list[tuple[str, str]]:
    """``(licence, text)`` of all notices, headers and whole licence texts."""
    whole = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in (resources.files(__package__) / "license_texts").iterdir()]
    return [(name, text) for name, texts in NOTICES.items() for text in texts] + sorted(whole)


def _vectors() -> tuple[dict[str, float], dict[str, list]]:
    """Inverse document frequencies of the templates' words, and per word its weight in each template."""
    notices = [(name, Counter(re.findall(r"[a-z0-9]+", text.lower()))) for name, text in templates()]
    known = Counter(word for _, words in notices for word in words)
    idf = {word: math.log((1 + len(notices)) / (1 + n)) + 1 for word, n in known.items()}
    weights: dict[str, list] = {word: [] for word in idf}
    for k, (name, words) in enumerate(notices):
        norm = math.sqrt(sum((n * idf[w]) ** 2 for w, n in words.items()))
        for word, n in words.items():
            weights[word].append((k, name, n * idf[word] / norm))
    return idf, weights


def declared(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``path, license, similarity`` of the files whose text declares a licence."""
    idf, weights = _vectors()
    spark = files.sparkSession
    terms = F.broadcast(spark.createDataFrame([(w, idf[w], weights[w]) for w in sorted(idf)],
                                              "word string, idf double, notices array<struct<notice:int,license:string,weight:double>>"))
    unknown = math.log(1 + len(templates())) + 1
    text = F.col("text")
    paragraphs = F.split(text, _BETWEEN)
    # A run is what remains between paragraphs that speak of something else.
    runs = F.split(F.array_join(F.transform(paragraphs, lambda x: F.when(x.rlike(CONDITIONS), x).otherwise("\0")), "\n"), "\0")
    whole = F.when(_file_name().rlike(LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    pieces = F.array_distinct(F.filter(F.concat(F.split(text, r"\n"), paragraphs, runs, whole), lambda x: x.rlike(SPEAKS)))
    units = (files.filter(text.rlike(SPEAKS)).select("path", F.explode(pieces).alias("piece"))
             .select("path", F.xxhash64("piece").alias("unit"), F.explode(F.regexp_extract_all(F.lower("piece"), F.lit("[a-z0-9]+"), F.lit(0))).alias("word"))
             .groupBy("path", "unit", "word").agg(F.count("*").alias("n")))
    found = materialize(units.join(terms, "word", "left").withColumn("tfidf", F.col("n") * F.coalesce("idf", F.lit(unknown))))
    norms = found.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"))
    products = (found.select("path", "unit", "tfidf", F.explode("notices").alias("t"))
                .groupBy("path", "unit", "t.notice", "t.license").agg(F.sum(F.col("tfidf") * F.col("t.weight")).alias("product")))
    scored = products.join(norms, ["path", "unit"]).select("path", "license", F.round(F.col("product") / F.col("norm"), 6).alias("similarity"))
    return _best(scored.filter(F.col("similarity") >= similarity), "path")


def _best(scored: DataFrame, key: str) -> DataFrame:
    best = F.min(F.struct((-F.col("similarity")).alias("less"), "license")).alias("best")
    return scored.groupBy(key).agg(best).select(key, "best.license", (-F.col("best.less")).alias("similarity"))


def _file_name() -> Column:
    return F.element_at(F.split("path", "/"), -1)


def directory(path: Column) -> Column:
    """The directory of a path; the top directory is the empty text."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``path, license, similarity, inherited_from`` of every path in ``files`` (``path, text``).

    ``inherited_from`` is the directory whose licence file decides; null for a file's own notice.
    """
    own = materialize(declared(files, similarity))
    in_directory = _best(own.filter(_file_name().rlike(LICENSE_FILE))
                         .select(directory(F.col("path")).alias("above"), "license", "similarity"), "above")
    folders = files.select(directory(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.when(F.col("folder") == "", F.array(F.lit(""))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.concat_ws("/", F.slice(parts, 1, k))))
    nearest = (folders.select("folder", F.explode(above).alias("above")).join(in_directory, "above")
               .groupBy("folder").agg(F.max_by(F.struct("license", "similarity", "above"), F.length("above")).alias("near")))
    inherited = files.select("path", directory(F.col("path")).alias("folder")).join(nearest, "folder", "left")
    return (inherited.join(own, "path", "left")
            .select("path", F.coalesce("license", "near.license").alias("license"),
                    F.coalesce("similarity", "near.similarity").alias("similarity"),
                    F.when(F.col("license").isNull(), F.col("near.above")).alias("inherited_from")))
