"""Find license notices in text by MinHash retrieval and exact shingle containment.

All work is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginflow.llm.common import let, materialize, read, whole_text

#: Short notices and the opening words of longer ones, by license identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", "Released under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
MARKS = ".,;:!?\"'()[]*"
#: What is left of comment marks at the start of a line once ``MARKS`` are gone.
COMMENT = r"(?m)^[^\S\n]*(?://+|#+|%+|--+|<--+|[/|>-](?=\s))"
SHINGLE_WORDS = 5
#: How windows are laid over texts, by the least number of shingles of the templates they serve: shingles to
#: a window, how far windows are apart, and one seed for each band of one MinHash value.  A text with 0.8 of a
#: template of under 25 shingles has them in one run, which holds a whole window, so both share every band.
#: In longer ones, windows with a similarity of 0.8 share one of four bands with probability 0.998.
LAYOUTS = (
    (15, 8, 4, (0x2B992DDF_A23249D6, 0x5BD1E995_9E3779B9, 0x1B873593_CC9E2D51, 0x2545F491_4F6CDD1D)),
    (6, 4, 2, (0x3C6EF372_FE94F82B,)),
    (1, 1, 1, (0x510E527F_ADE682D1,)),
)


def _run(values: Column, start: Column, count: int) -> list[Column]:
    """``count`` elements from ``start`` (from 0) on, null past the end; slice would copy the whole array each time."""
    return [F.get(values, start + k) for k in range(count)]


def shingles(text: Column) -> Column:
    """Hashes of every run of five words, lower-cased and without punctuation and comment marks (fewer words: one run)."""
    plain = F.regexp_replace(F.translate(F.lower(text), MARKS, ""), COMMENT, "")

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*_run(words, i, SHINGLE_WORDS)))

    return let(F.split(F.trim(F.regexp_replace(plain, r"\s+", " ")), " "), runs)


def _windows(hashes: Column, width: int, step: int, seeds: tuple[int, ...]) -> Column:
    """Band keys of windows ``step`` apart: the least hash in each band's own order."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - width, F.lit(0)) + (step - 1), F.lit(step))

    def least(seed: int) -> Column:
        mixed = F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(seed)))
        return let(mixed, lambda m: F.transform(starts, lambda i: F.least(*_run(m, i, width)) if width > 1 else F.get(m, i)))

    return F.concat(*(least(seed) for seed in seeds))


def find_licenses(docs: DataFrame, templates: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of document and template where the document has at least ``least`` of the template's shingles.

    ``templates`` has ``license`` and ``notice``.  Returns ``doc_id``, ``license``, ``notice`` and
    ``containment``.  Versions of a license (names that differ in the number at the end) share most of their
    words: one is left out if the document has none of the shingles that only it has, but has another's.
    Null and empty texts match nothing; repeated rows are reported once.
    """
    known = templates.where("trim(notice) <> ''").select("license", "notice", F.array_distinct(shingles(F.col("notice"))).alias("parts")).distinct()
    known = known.withColumn("template", F.xxhash64("license", "notice")).withColumn("family", F.regexp_replace("license", r"-[0-9.]+$", ""))
    versions = known.groupBy("family").agg(F.collect_list(F.struct("license", "parts")).alias("versions"))
    others = F.flatten(F.transform(F.filter("versions", lambda v: v["license"] != F.col("license")), lambda v: v["parts"]))
    known = materialize(known.join(versions, "family").withColumn("own", F.array_except("parts", others)).drop("versions"))
    keys = F.coalesce(*(F.when(F.size("parts") >= size, _windows(F.col("parts"), width, 1, seeds)) for size, width, _, seeds in LAYOUTS))
    wanted = known.select("template", F.explode(keys).alias("key")).distinct()
    texts = docs.select("doc_id", whole_text().alias("text")).where("trim(text) <> ''")
    hashed = texts.select("doc_id", shingles(F.col("text")).alias("parts"))
    asked = hashed.select("doc_id", F.explode(let(F.col("parts"), lambda p: F.concat(*(_windows(p, *layout) for _, *layout in LAYOUTS)))).alias("key"))
    pairs = materialize(asked.join(wanted, "key").select("doc_id", "template").distinct())
    checked = texts.join(pairs, "doc_id").join(known, "template")
    held = checked.select("doc_id", "family", "license", "notice", "own", F.size("parts").alias("size"), F.array_intersect("parts", shingles(F.col("text"))).alias("held"))
    found = held.withColumn("containment", F.size("held") / F.col("size")).where(F.col("containment") >= least)
    found = found.groupBy("doc_id", "family", "license", "notice").agg(F.max("containment").alias("containment"), F.max(F.arrays_overlap("own", "held")).alias("certain"))
    certain = F.max("certain").over(Window.partitionBy("doc_id", "family"))
    return found.withColumn("told", certain).where("certain or not told").select("doc_id", "license", "notice", "containment")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return find_licenses(read(spark, folder, "documents"), spark.createDataFrame(NOTICES, "license string, notice string"))
