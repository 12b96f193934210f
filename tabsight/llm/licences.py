"""Licence scan: texts and runs of their words compared with licence templates by Dice over word bigrams.

A text is normalised to lower-case words. Two texts' Dice coefficient is twice the number of
shared distinct word bigrams over the sum of both numbers. It can only reach the threshold t when
the sizes a and b satisfy a >= b * t / (2 - t), and the other way round, and when as many bigrams
are shared. So sizes and shared words alone rule out most templates before any bigram is compared.
Licences of one family have almost the same notices. A match therefore counts only where no other licence's
template comes closer to the same words. Only built-in expressions are used.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.8
#: Full texts of licences, one file each.
FULL_TEXTS = Path(__file__).with_name("licence_texts")

#: Notices and headers by which texts state their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}

#: Conditions of the Creative Commons licences, in short and as they are written out.
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _short, _long in CREATIVE_COMMONS.items():
    NOTICES[f"CC-{_short}-4.0"] = [f"Licensed under CC {_short} 4.0.", f"This work is licensed under a Creative Commons {_long} 4.0 International License."]

#: The GNU licences: name, version, and what they call the work.
GNU = {"GPL-2.0": ("General", "2", "program"), "GPL-3.0": ("General", "3", "program"), "LGPL-2.1": ("Lesser General", "2.1", "library"),
       "LGPL-3.0": ("Lesser General", "3", "library"), "AGPL-3.0": ("Affero General", "3", "program")}
for _licence, (_name, _version, _work) in GNU.items():
    NOTICES[_licence] = [f"This work is licensed under the GNU {_name} Public License, version {_version}.",
                         f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as "
                         f"published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."]

#: Full texts that differ from one at hand mostly by a name: the text at hand, its name, and theirs.
RENAMED = {f"CC-{short}-4.0": ("CC-BY-SA-4.0", "Attribution-ShareAlike", long) for short, long in CREATIVE_COMMONS.items() if short != "BY-SA"}

#: Templates of different licences from this Dice coefficient on are compared on every match of either.
ALIKE = 0.5
#: Runs are first compared at so many places per length of a template, then around the places that come near.
PLACES = 64


def _words(text) -> F.Column:
    """Lower-case words of letters and digits; marks count as gaps."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words) -> F.Column:
    """Pairs of neighbouring words in their order; a single word is its own pair."""
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.when(F.size(words) > 1, pairs).otherwise(words)


def licence_templates(spark: SparkSession, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """licence, notice of each template: ``notices``, or all known notices, headers and full texts."""
    rows = [(name, text) for name, texts in (NOTICES if notices is None else notices).items() for text in texts]
    if notices is None:
        texts = {path.stem: path.read_text("utf-8") for path in sorted(FULL_TEXTS.glob("*.txt"))}
        rows += texts.items()
        rows += [(licence, re.sub(old, new, " ".join(texts[like].split()), flags=re.IGNORECASE)) for licence, (like, old, new) in RENAMED.items()]
    return spark.createDataFrame(rows, "licence string, notice string")


def _measured(templates: DataFrame, ratio: float) -> DataFrame:
    """licence, known, vocabulary, span, least, most, least_words, rivals: bigrams and words of each template, and its bounds.

    A match has from ``least`` to ``most`` distinct bigrams and shares ``least`` of them. These begin with
    ``least_words`` different words at least: as many as it takes when the words that begin most bigrams come first.
    ``rivals`` are the bigrams of other licences' templates that are alike.
    """
    known = (templates.where("licence IS NOT NULL AND notice IS NOT NULL").select("licence", _words("notice").alias("words"))
             .where(F.size("words") > 0)
             .select("licence", F.array_distinct(_pairs(F.col("words"))).alias("known"), F.array_distinct("words").alias("vocabulary"),
                     F.greatest(F.size("words") - 1, F.lit(1)).alias("span"))
             .withColumn("least", F.ceil(F.size("known") * ratio - 1e-9).cast("int"))
             .withColumn("most", F.floor(F.size("known") / ratio + 1e-9).cast("int"))
             .withColumn("begins", F.transform("known", lambda x: F.substring_index(x, " ", 1))))
    times = F.transform(F.array_distinct("begins"), lambda x: F.size(F.filter("begins", lambda y: x == y)))
    state = lambda total, n: F.struct(total.cast("int").alias("total"), n.cast("int").alias("n"))
    words = F.aggregate(F.sort_array(times, asc=False), state(F.lit(0), F.lit(0)), lambda s, x: F.when(
        s["total"] < F.col("least"), state(s["total"] + x, s["n"] + 1)).otherwise(s), lambda s: s["n"])
    known = known.withColumn("least_words", words).drop("begins")
    other = known.select(F.col("licence").alias("other"), F.col("known").alias("rival"))
    alike = (F.col("licence") != F.col("other")) & (_dice(F.col("known"), F.col("rival")) >= ALIKE)
    rivals = (known.select("licence", "known").join(other, alike)  # the templates are a fixed, short list
              .groupBy("licence", "known").agg(F.collect_list("rival").alias("rivals")))
    return known.join(rivals, ["licence", "known"], "left").withColumn("rivals", F.coalesce("rivals", F.array()))


def _dice(a: F.Column, b: F.Column) -> F.Column:
    """Dice coefficient of two arrays without repeats."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def _with(value: F.Column, use) -> F.Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _best_starts(threshold: float) -> F.Column:
    """The starts whose run reaches the threshold and is the closest within a template's length around it.

    Moving a run by one word changes its coefficient by less than 3 / size. So every ``size / PLACES``-th
    word is tried first, then finer steps where the best run can still be, and at last every word.
    """
    size, span, starts = F.size("known"), F.col("span"), F.col("starts")
    for places in (PLACES, 8 * PLACES, None):
        step = F.greatest(F.floor(size / places), F.lit(1)).cast("int") if places else F.lit(1)
        margin = 3 * (step - 1) / size
        around = F.ceil(span / step).cast("int")
        place = lambda start, step=step: start - F.pmod(start - 1, step)
        starts = _with(starts, _narrowed(place, margin, around, threshold)) if places is None else F.when(
            step > 1, _with(starts, _narrowed(place, margin, around, threshold))).otherwise(starts)
    return starts


def _narrowed(place, margin: F.Column, around: F.Column, threshold: float):
    """A function of starts that keeps those near which the best runs begin."""
    def tried(p: F.Column) -> F.Column:
        run = F.array_distinct(F.slice("pairs", p, F.col("span")))
        return F.struct(p.alias("p"), _dice(run, F.col("known")).alias("dice"))

    def leading(found: F.Column) -> F.Column:
        def leads(x: F.Column, i: F.Column) -> F.Column:
            others = F.slice(found, F.greatest(i + 1 - around, F.lit(1)), 2 * around + 1)
            return (x["dice"] >= threshold - margin) & ~F.exists(
                others, lambda y: (y["dice"] > x["dice"] + 2 * margin) & (F.abs(y["p"] - x["p"]) < F.col("span")))
        return F.transform(F.filter(found, leads), lambda x: x["p"])

    def narrowed(starts: F.Column) -> F.Column:
        places = F.array_distinct(F.transform(starts, lambda s: place(s)))
        return _with(_with(F.transform(places, tried), leading), lambda kept: F.filter(starts, lambda s: F.array_contains(kept, place(s))))

    return narrowed


def scan_licences(docs: DataFrame, templates: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, licence, dice, n_parts: the licences that a document states, with the best match.

    Compared are each line, the whole text, and each run of as many words as the template has that begins with one of
    its bigrams; so a notice counts that is wrapped over lines or stands within a longer one. Where templates of several
    licences match the same words, the closest one counts, and all of them at a tie. n_parts tells how many
    lines and whole texts match; it is 0 where only a run does. Null texts and texts without words state none. Rows with
    equal doc_id count as one document, and so do rows without one. Several notices of one licence count once per line.
    """
    known = _measured(templates, threshold / (2 - threshold))
    # Most texts share few words with any template: these are found once, and each template is compared with them only.
    all_words = known.agg(F.array_distinct(F.flatten(F.collect_list("vocabulary"))).alias("all_words"))
    texts = docs.select("doc_id", "text", _words("text").alias("words")).crossJoin(F.broadcast(all_words))  # one row
    texts = texts.select("doc_id", "text", "words", F.array_intersect("words", "all_words").alias("shared"))
    pairs = F.when(F.size("vocabulary") > 1, _pairs(F.col("words"))).otherwise(F.col("words"))
    # Nested, so that Spark cannot test the costly condition first.
    matches = F.when(F.size("words") >= F.col("least"), F.when(
        F.size(F.array_intersect("shared", "vocabulary")) >= F.col("least_words"), F.size(F.array_intersect(pairs, "known")) >= F.col("least")))
    near = texts.join(F.broadcast(known), matches).withColumn("pairs", pairs)
    hits = F.filter(F.transform("pairs", lambda x, i: F.when(F.array_contains("known", x), i + 1)), lambda i: i.isNotNull())
    near = near.withColumn("hits", hits)
    # A run can only match when enough of its bigrams, repeated ones included, are the template's.
    near = near.withColumn("starts", F.filter("hits", lambda x, i: F.get("hits", i + F.col("least") - 1) < x + F.col("span")))
    near = near.withColumn("starts", _best_starts(threshold))
    run = lambda start, span: F.array_distinct(F.slice("pairs", start, span))
    part = lambda k, line, start: F.struct(k.cast("int").alias("part"), line.cast("string").alias("line"), start.cast("int").alias("start"))
    lines = F.when(F.contains("text", F.lit("\n")), F.array_append(F.split("text", "\n"), F.col("text"))).otherwise(F.array("text"))
    parts = F.concat(F.transform(lines, lambda x, i: part(i, x, F.lit(None))), F.transform("starts", lambda x: part(F.lit(-1), F.lit(None), x)))
    compared = near.select("doc_id", "licence", "known", "least", "most", "span", "rivals", "pairs", F.explode(parts).alias("part"))
    bigrams = F.when(F.col("part.start").isNull(), F.array_distinct(_pairs(_words("part.line")))).otherwise(
        run(F.coalesce("part.start", F.lit(1)), F.col("span")))
    found = (compared.withColumn("bigrams", bigrams).where(F.size("bigrams").between(F.col("least"), F.col("most")))
             .withColumn("dice", _dice(F.col("bigrams"), F.col("known"))).where(F.col("dice") >= threshold))
    closer = F.exists("rivals", lambda rival: _dice(F.col("bigrams"), rival) > F.col("dice"))
    return (found.where(~closer).groupBy("doc_id", "licence", F.col("part.part").alias("part")).agg(F.max("dice").alias("dice"))
            .groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"), F.count_if(F.col("part") >= 0).alias("n_parts")))


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences stated in every document."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"), licence_templates(spark))
