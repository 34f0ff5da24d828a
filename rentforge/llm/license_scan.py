"""Licences of the files of a tree, from licence statements and licence files.

Every line of a file, and every run of words in it that is as long as a licence
template, is compared with the templates by the cosine of sparse TF-IDF vectors.
Licence titles that fill a line and SPDX tags name their licence directly. A file without a statement of its own takes the licence of the
nearest directory above it that has a licence file. All steps are DataFrame
operations.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentforge.llm.text import written

# Customary notices and opening sentences, by SPDX identifier.
TEMPLATES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work, CC0 1.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
# Lines that consist of a licence's title, in lower case and without punctuation.
TITLES = {
    "mit license": "MIT", "the mit license": "MIT", "the mit license mit": "MIT",
    "apache license 2 0": "Apache-2.0", "apache license version 2 0": "Apache-2.0",
    "bsd 3 clause license": "BSD-3-Clause", "mozilla public license version 2 0": "MPL-2.0",
    "gnu general public license version 2": "GPL-2.0", "gnu general public license version 3": "GPL-3.0",
    "gnu lesser general public license version 3": "LGPL-3.0", "gnu affero general public license version 3": "AGPL-3.0",
    "the unlicense": "Unlicense",
}
SPDX_TAG = r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9.+-]+(?:\s+(?:AND|OR|WITH)\s+[A-Za-z0-9.+-]+)*)"
MIN_SIMILARITY = 0.75
LICENSE_FILE_NAME = r"(?i)^(licen[cs]e|copying|unlicense)([-._].*)?$"


def words_of(text: Column) -> Column:
    """Distinct lower-case words; ``4.0`` gives ``4`` and ``0``."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")


def word_runs(text: Column, lengths: Sequence[int], keys: Column) -> Column:
    """The text, and its runs of so many words that hold one of ``keys``, as structs of ``line`` and ``first``,
    which tells whether the run opens the text."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    struct = lambda line, first: F.struct(line.alias("line"), first.alias("first"))

    def runs(n: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1))),
                          lambda at: F.arrays_overlap(F.slice(words, at, n), keys))
        return F.when(F.size(words) > n, F.transform(
            starts, lambda at: struct(F.array_join(F.slice(words, at, n), " "), at == 1))).otherwise(F.array())

    return F.concat(F.array(struct(F.trim(text), F.lit(True))), *map(runs, lengths))


def telling_words(templates: Sequence[tuple[str, str]], idf: dict[str, float], min_similarity: float) -> list[str]:
    """Words of which every text that is similar enough to a template holds at least one."""
    keys = set()
    for _, words in template_terms(templates):
        # The square of the similarity is at most the shared part of the template's squared weight.
        left = sum(idf[w]**2 for w in words)
        least = min_similarity**2 * left * (1 - 1e-5)
        for w in sorted(words, key=lambda w: (-idf[w], w)):
            if left < least:
                break
            keys.add(w)
            left -= idf[w]**2
    return sorted(keys)


def literal_rows(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A small constant table."""
    structs = [F.struct(*(F.lit(v).alias(n) for v, n in zip(row, names))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def template_terms(templates: Sequence[tuple[str, str]]) -> list[tuple[str, set[str]]]:
    return [(name, set(re.findall(r"[^\W_]+", text.lower()))) for name, text in templates]


def rarity(files: DataFrame, text: Column, vocabulary: Sequence[str]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of the template words over all files, and that of a word
    found in one file, which stands for words outside the templates."""
    present = F.array_intersect(words_of(text), F.array(*map(F.lit, vocabulary)))
    # The null entry counts the files. At most one row per template word is collected.
    counts = dict(files.select(F.explode(F.array_append(F.coalesce(present, F.array().cast("array<string>")),
                                                        F.lit(None).cast("string"))).alias("word"))
                  .groupBy("word").count().collect())
    n = counts.get(None, 0)
    idf = lambda df: math.log((n + 1) / (df + 1)) + 1
    return {w: idf(counts.get(w, 0)) for w in vocabulary}, idf(min(n, 1))


def statements(spark: SparkSession, lines: DataFrame, templates: Sequence[tuple[str, str]],
               idf: dict[str, float], other_idf: float, min_similarity: float) -> DataFrame:
    """Licence and similarity of the distinct ``line`` values that match a template.

    A word counts once per line. Returns the best template; ties go to the first name.
    """
    terms = template_terms(templates)
    norms = [math.sqrt(sum(idf[w]**2 for w in words)) for _, words in terms]
    rows = [(i, name, w, idf[w]**2 / norms[i]) for i, (name, words) in enumerate(terms) for w in sorted(words)]
    # As many rows as the templates have words.
    table = F.broadcast(literal_rows(spark, rows, ("template", "license", "word", "weight")))
    weights = F.broadcast(literal_rows(spark, sorted(idf.items()), ("word", "idf")))
    words = lines.select("line").distinct().withColumn("word", F.explode(words_of(F.col("line"))))
    length = (words.join(weights, "word", "left").groupBy("line")
              .agg(F.sqrt(F.sum(F.pow(F.coalesce("idf", F.lit(other_idf)), F.lit(2)))).alias("length")))
    dots = words.join(table, "word").groupBy("line", "template", "license").agg(F.sum("weight").alias("dot"))
    near = (dots.join(length, "line").withColumn("similarity", F.round(F.col("dot") / F.col("length"), 6))
            .where(F.col("similarity") >= min_similarity))
    return near.groupBy("line").agg(F.min(F.struct((-F.col("similarity")).alias("d"), "license")).alias("best")).select(
        "line", F.col("best.license").alias("license"), (-F.col("best.d")).alias("similarity"))


def scan_licenses(spark: SparkSession, files: DataFrame, path: Column, text: Column, key_col: str,
                  templates: Sequence[tuple[str, str]] = tuple(TEMPLATES),
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Licence of every file.

    ``path`` has directories separated by ``/``. Returns a row per input row with
    ``key_col``, ``path``, ``license``, ``similarity`` of the file's own best
    statement, and ``directory``, where the licence was inherited from. A file is a
    licence file, which speaks for its directory, if it states a licence and either
    bears a customary name or opens with the statement. A directory with several
    licences has the one that most of its licence files state, then the first name.
    Null texts state nothing; null paths inherit nothing.
    """
    vocabulary = sorted({w for _, words in template_terms(templates) for w in words})
    # Written once, as every step below reads the texts or the paths again.
    rows = written(spark, files.select(F.col(key_col).alias("key"), path.alias("path"), text.alias("text")), "files")
    idf, other_idf = rarity(rows, F.col("text"), vocabulary)
    # A line with more words from outside the templates cannot be similar enough to any.
    heaviest = max(sum(idf[w]**2 for w in words) for _, words in template_terms(templates))
    spare = int(heaviest * (1 / min_similarity**2 - 1) / other_idf**2)
    known = F.array(*map(F.lit, vocabulary))
    rows = rows.withColumn(
        "directory", F.when(F.instr("path", "/") > 0, F.regexp_replace("path", r"/[^/]*$", "")).otherwise(""))
    lines = rows.select("key", "path", "directory", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keys = F.array(*map(F.lit, telling_words(templates, idf, min_similarity)))
    lengths = sorted({len(re.findall(r"[^\W_]+", text)) for _, text in templates})
    where = ["key", "path", "directory", "at"]
    words = words_of(F.col("line"))
    short = (lines.where(F.arrays_overlap(words, keys)).select(*where, F.inline(word_runs(F.col("line"), lengths, keys)))
             .where(F.size(F.array_except(words, known)) <= spare))
    similar = short.join(statements(spark, short, templates, idf, other_idf, min_similarity), "line")
    title = F.trim(F.regexp_replace(F.lower("line"), r"[^\p{L}\p{N}]+", " "))
    titles = F.create_map(*(F.lit(v) for pair in TITLES.items() for v in pair))
    tag = F.regexp_extract("line", SPDX_TAG, 1)
    named_directly = lines.where(F.lower("line").contains("license")).select(
        *where, F.lit(True).alias("first"), F.when(tag != "", tag).otherwise(F.try_element_at(titles, title)).alias("license"),
        F.lit(1.0).alias("similarity")).where(F.col("license").isNotNull())
    # A line states one licence: the words of one notice are similar to those of others.
    stated = (similar.select(named_directly.columns).union(named_directly).groupBy(*where)
              .agg(F.min(F.struct((-F.col("similarity")).alias("d"), "license", (~F.col("first")).alias("later"))).alias("s"))
              .select(*where, "s.license", (-F.col("s.d")).alias("similarity"), (~F.col("s.later")).alias("first")))
    best = F.min(F.struct((-F.col("similarity")).alias("d"), "license")).alias("best")
    own = stated.groupBy("key", "path").agg(best).select(
        F.col("key").alias("own_key"), F.col("path").alias("own_path"), F.col("best.license").alias("own"),
        (-F.col("best.d")).alias("similarity"))

    named = F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENSE_FILE_NAME)
    votes = (stated.where(((F.col("at") == 0) & F.col("first")) | named).groupBy("directory", "license")
             .agg(F.countDistinct("path").alias("files")))
    governed = votes.groupBy("directory").agg(F.min(F.struct((-F.col("files")).alias("n"), "license")).alias("v")).select(
        F.col("directory").alias("above"), F.col("v.license").alias("inherited"))
    # Each distinct directory looks up all directories above it and keeps the longest that answers.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (rows.select("directory").where(F.col("directory").isNotNull()).distinct()
               .select("directory", F.explode(F.array_distinct(F.array_append(above, F.lit("")))).alias("above"))
               .join(governed, "above").groupBy("directory")
               .agg(F.max(F.struct(F.length("above").alias("n"), "above", "inherited")).alias("v"))
               .select("directory", F.col("v.above").alias("above"), F.col("v.inherited").alias("inherited")))
    out = (rows.select("key", "path", "directory")
           .join(own, F.col("key").eqNullSafe(F.col("own_key")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
           .join(nearest, "directory", "left"))
    return out.select(F.col("key").alias(key_col), "path", F.coalesce("own", "inherited").alias("license"), "similarity",
                      F.when(F.col("own").isNull(), F.col("above")).alias("directory"))
