"""Licence notices and whole licences in texts, found by the Dice coefficient over word pairs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.llm.expressions import let, ngram_hashes
from dyadflow.sources.tables import read_table

#: Licence and its wording: one of its notices, or its full text.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))),
)
#: Likeness from which a passage counts as a notice.
MIN_DICE = 0.8


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _templates(spark: SparkSession, notices: tuple[tuple[str, str], ...], min_dice: float) -> DataFrame:
    """Each notice's distinct word pairs, also by bucket, and how many of them a passage must share."""
    wordings = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("wording")) for name, text in notices])
    known = spark.range(1).select(F.inline(wordings)).select("license", _words(F.col("wording")).alias("words"))
    known = known.select("license", F.size("words").alias("n_words"), F.array_distinct(ngram_hashes(F.col("words"), 2)).alias("known"))
    # x shared pairs give at most 2x / (x + size), for a passage of nothing else
    need = F.ceil(F.size("known") * (min_dice / (2 - min_dice)) - 1e-9).cast("int")
    n = F.ceil(F.size("known") / 16).cast("int")
    buckets = F.transform(F.sequence(F.lit(0), n - 1), lambda b: F.filter("known", lambda pair: F.pmod(pair, n) == b))
    return known.where(F.size("known") > 0).select("*", need.alias("need"), buckets.alias("buckets"))


def _marked(pairs: Column) -> Column:
    """For each word pair of a text, in order: its place, where it stood before (or -1), and if the notice has it."""

    def mark(ordered: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            last = F.get(ordered, i - 1)
            known = F.array_contains(F.get("buckets", F.pmod(x["hash"], F.size("buckets")).cast("int")), x["hash"])
            return F.struct(x["at"].alias("at"), F.when(last["hash"] == x["hash"], last["at"]).otherwise(-1).alias("before"), known.alias("known"))

        return F.sort_array(F.transform(ordered, one))

    return let(F.sort_array(F.transform(pairs, lambda pair, i: F.struct(pair.alias("hash"), i.alias("at")))), mark)


def _passages(marked: Column) -> Column:
    """The most alike passage from each place where one can start.

    The best passage starts and ends with a run of pairs that the notice has:
    one more of them never lowers the coefficient.
    """

    def best(start: Column) -> Column:
        def longer(so_far: Column, x: Column) -> Column:
            new = x["before"] < start
            both = so_far["both"] + (new & x["known"]).cast("int")
            size = so_far["size"] + new.cast("int")
            dice = 2 * both / (size + F.size("known"))
            better = x["known"] & (dice > so_far["dice"])
            keep = lambda value, name: F.when(better, value).otherwise(so_far[name]).alias(name)
            return F.struct(both.alias("both"), size.alias("size"), keep(dice, "dice"), keep(both, "shared"), keep(x["at"] + 1, "last"))

        none = F.struct(F.lit(0).alias("both"), F.lit(0).alias("size"), F.lit(0.0).alias("dice"), F.lit(0).alias("shared"), F.lit(0).alias("last"))
        found = F.aggregate(F.slice(marked, start + 1, 2 * F.col("n_words")), none, longer)
        # in this order the passage that explains most of the text sorts first
        return let(found, lambda x: F.struct((-x["shared"]).alias("rank"), (-x["dice"]).alias("unlike"), F.col("license").alias("license"), start.alias("first"), x["last"].alias("last")))

    def starts(places: Column) -> Column:
        fresh = lambda place, i: F.coalesce(F.get(places, i - 1), F.lit(-2)) != place - 1
        enough = lambda place, i: F.coalesce(F.get(places, i + F.col("need") - 1) < place + 2 * F.col("n_words"), F.lit(False))
        return F.filter(places, lambda place, i: fresh(place, i) & enough(place, i))

    places = F.transform(F.filter(marked, lambda x: x["known"]), lambda x: x["at"])
    return F.transform(let(places, starts), best)


def _apart(ordered: Column) -> Column:
    """Passages that overlap none before them in the list."""
    meets = lambda x: lambda other: (other["first"] <= x["last"]) & (x["first"] <= other["last"])
    return F.aggregate(ordered, F.slice(ordered, 1, 0), lambda kept, x: F.when(F.exists(kept, meets(x)), kept).otherwise(F.concat(kept, F.array(x))))


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """Passages of documents that are worded like a licence notice or a whole licence.

    ``docs`` has doc_id and text.  A passage may be part of a line or run over
    several, and has at most twice the words of the notice.  Returns doc_id,
    line_no (from 1) of its first line, line (all lines that it touches), license
    and dice.  Of overlapping passages the one that shares most word pairs with
    its notice stays; of equal ones the most alike, then the first by name.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.array_distinct(ngram_hashes(_words(F.col("text")), 2)).alias("own"))
    # few documents share enough pairs with a notice, and only these are searched
    alike = F.when(F.size("own") >= F.col("need"), F.size(F.array_intersect("own", "known")) >= F.col("need")).otherwise(False)
    likely = rows.join(F.broadcast(_templates(docs.sparkSession, notices, min_dice)), alike)
    passages = let(_marked(ngram_hashes(_words(F.col("text")), 2)), _passages)
    found = likely.select("row", "doc_id", "text", F.filter(passages, lambda x: -x["unlike"] >= min_dice).alias("found"))
    texts = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"), F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))
    lines = F.split("text", "\n")
    line_of_word = F.flatten(F.transform(lines, lambda line, i: F.transform(_words(line), lambda word: i + 1)))
    placed = let(line_of_word, lambda at: F.transform(_apart(F.col("found")), lambda x: F.struct(F.get(at, x["first"]).alias("first"), F.get(at, x["last"]).alias("last"), x["license"].alias("license"), (-x["unlike"]).alias("dice"))))
    return texts.select("doc_id", lines.alias("lines"), F.explode(placed).alias("x")).select(
        "doc_id",
        F.col("x.first").cast("long").alias("line_no"),
        F.array_join(F.slice("lines", F.col("x.first"), F.col("x.last") - F.col("x.first") + 1), "\n").alias("line"),
        "x.license",
        "x.dice",
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(read_table(spark, base_dir, "documents"))
