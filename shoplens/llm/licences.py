"""Find the licence of every file in a tree, from its own text or from the directories above.

Whole texts, comments and paragraphs that mention a licence or copyright are
compared with full licence texts and standard headers by the cosine of their
TF-IDF vectors over word pairs, with comment marks removed and lines joined.
Single sentences are compared with short notices over words. An SPDX tag counts
by its first identifier. Licence files also stand for their directory:
a file without a notice of its own inherits from the nearest directory above it
that has one.

Equal passages are scored once, and document frequencies count every
occurrence. Ties go to the licence that sorts first. Null and empty texts have no
notice but can inherit. Files with a null path have no directory. Repeated rows
get equal results.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.store import stored

# Short notices by which licences are known, with their SPDX names.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted under the BSD License"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
)
# Passages start with a line break, which a sentence never holds; they are compared by word pairs.
PASSAGE = "\n"
TAG = "SPDX-License-Identifier: "


def known_passages() -> tuple[tuple[str, str], ...]:
    """Full licence texts, standard headers and the first paragraph of each header."""
    found = []
    for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = file.read_text("utf-8")
        name = file.name.removesuffix(".txt").removesuffix(".header")
        found += [(name, PASSAGE + part) for part in ((text, text.split("\n\n")[0]) if file.name.endswith(".header.txt") else (text,))]
    return tuple(found)


def known_tags(names: list[str]) -> tuple[tuple[str, str], ...]:
    return tuple((name, TAG + name + end) for name in names for end in (("", "+", "-only", "-or-later") if "GPL" in name else ("",)))


PASSAGES = known_passages()
TEMPLATES = NOTICES + PASSAGES + known_tags(sorted({name for name, _ in NOTICES + PASSAGES}))
CUE = r"(?i)licen[sc]|copyright|spdx|creative commons"
SENTENCE_END = r"\n|(?<=[.!?;])[ \t]+"
MARK = r"(?:/\*+|\*+/|\*+|//+!?|#+|;+|--+>?|%+|<!--+|dnl\b|(?i:rem)\b)"
COMMENT = rf"(?m)(?:^[ \t]*+{MARK}[^\n]*+\n?+)++|/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\"\"\"(?s:.*?)\"\"\""
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
LEAST_COSINE = 0.75


def terms(text: Column) -> Column:
    """The words of a sentence, an SPDX tag being one word, or the word pairs of a passage."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"spdx-license-identifier: [a-z0-9.+-]+|[\p{L}\p{N}]+(?:[.-]\p{N}+)*"), F.lit(0))
    pairs = F.transform(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b")), lambda p: F.concat_ws(" ", p["a"], p["b"]))
    return F.when(text.startswith(PASSAGE), pairs).otherwise(words)


def candidates(text: Column) -> Column:
    """Everything in a text that may be a notice: passages, sentences and SPDX tags."""
    plain = lambda t: F.regexp_replace(t, rf"(?m)^[ \t]*{MARK}[ \t]*|[ \t]*(?:\*+/|--+>|\*+)?[ \t]*$", "")
    joined = lambda t: F.trim(F.regexp_replace(t, r"\s+", " "))
    paragraphs = F.transform(F.split(plain(text), r"\n\s*\n"), joined)
    passages = F.concat(F.array(text), F.regexp_extract_all(text, F.lit(COMMENT), F.lit(0)))
    passages = F.concat(F.transform(passages, lambda t: joined(plain(t))), paragraphs)
    sentences = F.concat(F.split(plain(text), SENTENCE_END), F.flatten(F.transform(paragraphs, lambda t: F.split(t, SENTENCE_END))))
    tags = F.transform(F.regexp_extract_all(text, F.lit(r"(?i)SPDX-License-Identifier:[ \t(]*([a-z0-9.+-]+)"), F.lit(1)), lambda t: F.concat(F.lit(TAG), t))
    every = F.concat(F.transform(passages, lambda t: F.concat(F.lit(PASSAGE), t)), sentences, tags)
    return F.when(text.rlike(CUE), F.array_distinct(F.filter(every, lambda t: t.rlike(CUE))))


def notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("notice")) for name, text in notices])
    return spark.range(1).select(F.explode(rows).alias("n")).select("n.*")


def digest(sentence: Column) -> Column:
    return F.unhex(F.md5(sentence))


def scored_sentences(sentences: DataFrame, notices: DataFrame) -> DataFrame:
    """The best licence and cosine of each distinct sentence or passage in ``sentences`` (sentence), which is named by its digest.

    Terms stand as 64-bit hashes, since most of the data between stages are terms.
    """
    times = sentences.groupBy("sentence").agg(F.count("*").alias("times"))
    seen = stored(times.select(digest(F.col("sentence")).alias("sentence"), "times", F.transform(terms(F.col("sentence")), lambda t: F.xxhash64(t)).alias("terms")), "sentences")
    total = seen.agg(F.sum("times").alias("total"))
    frequency = seen.select("times", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.sum("times").alias("found"))
    known = notices.select("licence", F.md5("notice").alias("notice"), F.explode(F.transform(terms(F.col("notice")), lambda t: F.xxhash64(t))).alias("term")).groupBy("licence", "notice", "term").agg(F.count("*").alias("tf"))
    counted = seen.select("sentence", F.explode("terms").alias("term")).groupBy("sentence", "term").agg(F.count("*").alias("tf"))
    # A single row holds the number of sentences.
    idf = stored(frequency.join(F.broadcast(total)).select("term", (F.log((F.col("total") + 1) / (F.col("found") + 1)) + 1).alias("idf"), "total"), "term-weights")
    rare = F.log(F.coalesce(F.max("total").over(Window.partitionBy(F.lit(0))), F.lit(0)) + 1) + 1
    weighed = lambda rows: rows.join(idf, "term", "left")
    known = weighed(known).withColumn("weight", F.col("tf") * F.coalesce("idf", rare))
    known = known.withColumn("norm", F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("licence", "notice")))).select("licence", "notice", "term", (F.col("weight") / F.col("norm")).alias("known_weight"))
    own = weighed(counted).withColumn("weight", F.col("tf") * F.col("idf"))
    norms = own.groupBy("sentence").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    # The notices are a fixed list, so the table of their terms is small.
    products = own.join(F.broadcast(known), "term").groupBy("sentence", "licence", "notice").agg(F.sum(F.col("weight") * F.col("known_weight")).alias("product"))
    cosines = products.join(norms, "sentence").withColumn("cosine", F.round(F.col("product") / F.col("norm"), 9))
    best = cosines.groupBy("sentence").agg(F.min(F.struct((-F.col("cosine")).alias("distance"), "licence")).alias("best"))
    return best.select("sentence", F.col("best.licence").alias("licence"), (-F.col("best.distance")).alias("cosine"))


def file_licences(files: DataFrame, notices: tuple[tuple[str, str], ...] = TEMPLATES, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Add licence, cosine and ``licence_from`` to ``files`` (path, text and others), and drop the text.

    ``licence_from`` is ``text`` for a notice in the file, or else the directory it comes from.
    """
    others = [F.col(f"`{c}`") for c in files.columns if c not in ("text", "licence", "cosine", "licence_from")]
    passages = files.select(F.explode(candidates(F.col("text"))).alias("sentence"))
    known_notices = stored(notice_table(files.sparkSession, notices), "notices")
    known = stored(scored_sentences(passages, known_notices).filter(F.col("cosine") >= least_cosine), "known-sentences")
    digests = F.transform(candidates(F.col("text")), digest)
    files = stored(files.select(*others, F.col("path").alias("_path"), digests.alias("_notices"), F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("_directory")), "files")

    best = F.min(F.struct((-F.col("cosine")).alias("distance"), "licence")).alias("_best")
    noted = files.filter("_notices is not null")
    by_notices = noted.select("_notices").distinct()
    own = by_notices.select("_notices", F.explode("_notices").alias("sentence")).join(known, "sentence").groupBy("_notices").agg(best)

    named = noted.filter(F.col("_path").rlike(LICENCE_FILE)).select("_directory", F.explode("_notices").alias("sentence"))
    roots = named.join(known, "sentence").groupBy("_directory").agg(best)
    roots = stored(roots.select(F.col("_directory").alias("above"), F.col("_best").alias("above_best")), "licensed-directories")
    # Each directory looks once for the nearest one above it; files then join by directory.
    parts = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (files.select("_directory").distinct().select("_directory", F.explode(F.array_distinct(above)).alias("above")).join(roots, "above")
               .groupBy("_directory").agg(F.max_by(F.struct("above", "above_best"), F.length("above")).alias("_nearest")))
    # Files without notices have nothing to look up, and would all share one key.
    others_found = files.filter("_notices is null").withColumn("_best", F.lit(None).cast(own.schema["_best"].dataType))
    found = noted.join(own, "_notices", "left").unionByName(others_found).join(nearest, "_directory", "left")
    chosen = F.coalesce("_best", "_nearest.above_best")
    return found.select(*others, chosen["licence"].alias("licence"), (-chosen["distance"]).alias("cosine"),
                        F.when(F.col("_best").isNotNull(), "text").otherwise(F.col("_nearest.above")).alias("licence_from"))
