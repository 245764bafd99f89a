"""Licence of every file: its own, or that of the nearest directory with a licence file.

Passages of headers and whole licence files are compared with known notices and
full licence texts by the cosine of their sparse TF-IDF vectors.  Everything is
DataFrame functions.
"""

from __future__ import annotations

import math
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Licence notices as they stand in file headers, by SPDX identifier.  The full texts are in ``license_texts``.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0. This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to you under the Apache License, Version 2.0"),
]
#: Only passages with one of these are compared.
_CUES = r"(?i)licen[sc]e|copyright|permission|permitted|redistribut|public domain"
#: File names, without ending, that speak for their directory.
_LICENCE_FILES = r"(?i)^(licen[sc]e|copying|notice|unlicense)([.-][^/]*)?$"
#: What a comment line of the usual languages begins with.
_COMMENT = r"[ \t]*+(?:#|/\*|\*|//|--|;|%|<!--)"
#: Lines before and after one with a cue that are joined with it, as notices are wrapped.
_AROUND = (0, 1, 2)


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")


def templates(spark: SparkSession) -> DataFrame:
    """``template`` (a number), ``license`` and ``passage`` of all notices and full texts."""
    files = sorted((f for f in resources.files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    known = NOTICES + [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files]
    return spark.createDataFrame([(i, *t) for i, t in enumerate(known)], "template int, license string, passage string")


def passages(files: DataFrame) -> DataFrame:
    """``path``, ``number`` and ``passage`` of whatever may be a licence in the files' whole texts.

    These are the whole text of a file named like a licence; blocks of text
    between blank lines, where a comment is a block of its own; paragraphs
    within comments; and each line with a cue, alone and with its neighbours.
    """
    text = F.regexp_replace(F.replace("text", F.lit("\r"), F.lit("")), rf"(?m)^({_COMMENT}[^\n]*+)\n(?!{_COMMENT})", "$1\n\n")
    cued = files.where(F.col("text").rlike(_CUES)).select("path", text.alias("_text"))
    split = cued.select("path", "_text", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[\p{L}\p{N}]")).alias("_lines"))
    at = F.filter(F.transform("_lines", lambda x, i: F.when(x.rlike(_CUES), i)), lambda i: i.isNotNull())
    placed = split.select("path", "_text", "_lines", at.alias("_at"))
    joined = F.transform("_at", lambda i: F.array(*(
        F.array_join(F.slice("_lines", F.greatest(i - n, F.lit(0)) + 1, F.least(i, F.lit(n)) + n + 1), " ") for n in _AROUND)))
    blocks = F.concat(F.split("_text", r"\n[ \t]*+\n"), F.split("_text", r"\n[^\p{L}\p{N}\n]*+\n"))
    whole = F.when(_name().rlike(_LICENCE_FILES), F.array("_text")).otherwise(F.array().cast("array<string>"))
    found = F.concat(whole, F.filter(blocks, lambda x: x.rlike(_CUES)), F.flatten(joined))
    return placed.select("path", F.posexplode(F.array_distinct(found)).alias("number", "passage"))


def _name() -> Column:
    return F.regexp_extract("path", r"([^/]*)$", 1)


def _vectors(passages: DataFrame, weights: DataFrame, rarest: float, keys: list[str], name: str) -> DataFrame:
    """``keys``, ``term``, its TF-IDF share ``w`` in a vector of length 1, and the passage's number of words, ``size``.

    Terms that no template has weigh as much as the ``rarest``; they lengthen the vector but are not returned.
    """
    counts = passages.select(*keys, F.explode(_terms(F.col("passage"))).alias("term")).groupBy(*keys, "term").count()
    weighed = stored(counts.join(F.broadcast(weights), "term", "left").select(
        *keys, "term", "count", F.col("idf").isNotNull().alias("known"),
        (F.col("count") * F.coalesce("idf", F.lit(rarest))).alias("w")), name)
    lengths = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_length"), F.sum("count").alias("size"))
    return weighed.where("known").join(lengths, keys).select(*keys, "term", (F.col("w") / F.col("_length")).alias("w"), "size")


def notices(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``path``, ``license`` and ``score`` of files that hold a passage like a template.

    The longest such passage decides, so a full licence counts before a notice
    quoted in it; then the best template, ties going to the first identifier in
    the alphabet.  A licence without a template may be taken for a close relative.
    """
    known = templates(files.sparkSession)
    used = known.select("template", F.explode(F.array_distinct(_terms(F.col("passage")))).alias("term"))
    total = known.count()
    weights = used.groupBy("term").agg((F.log(F.lit(1.0 + total) / (1 + F.count(F.lit(1)))) + 1).alias("idf"))
    rarest = math.log((1 + total) / 2) + 1
    like = _vectors(known, weights, rarest, ["template"], "licence-templates").join(F.broadcast(known.select("template", "license")), "template")
    own = _vectors(passages(files), weights, rarest, ["path", "number"], "licence-passages").withColumnRenamed("w", "_w")
    scores = own.join(F.broadcast(like.drop("size")), "term").groupBy("path", "number", "size", "template", "license").agg(
        F.sum(F.col("_w") * F.col("w")).alias("score"))
    best = F.min(F.struct((-F.col("size")).alias("size"), (-F.round("score", 9)).alias("score"), "license")).alias("best")
    return scores.where(F.col("score") >= threshold).groupBy("path").agg(best).select(
        "path", "best.license", (-F.col("best.score")).alias("score"))


def file_licenses(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``path``, ``license``, ``score`` and ``from_path``, where the licence stands, for every distinct path.

    A file without a notice of its own gets the licence of the nearest ancestor
    directory that has a licence file with one; of several there, the best
    score decides, then the name.  Files with neither have nulls.  Rows with a null path are left out;
    rows with the same path count as one file.  Other columns are ignored.
    """
    files = files.select("path", "text").where("path is not null")
    own = stored(notices(files, threshold), "licence-notices")
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    granted = own.where(_name().rlike(_LICENCE_FILES)).groupBy(folder.alias("ancestor")).agg(
        F.min(F.struct((-F.col("score")).alias("score"), "path", "license")).alias("grant"))
    paths = files.select("path").distinct().join(own, "path", "left").withColumn("folder", folder)
    parts = F.split("folder", "/")
    steps = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    ancestors = paths.select("folder").distinct().select("folder", F.explode(steps).alias("ancestor"))
    nearest = ancestors.join(granted, "ancestor").groupBy("folder").agg(F.max_by("grant", F.length("ancestor")).alias("grant"))
    found = paths.join(nearest, "folder", "left")
    inherited = F.col("license").isNull()
    return found.select(
        "path",
        F.coalesce("license", "grant.license").alias("license"),
        F.when(inherited, -F.col("grant.score")).otherwise(F.col("score")).alias("score"),
        F.when(inherited, F.col("grant.path")).otherwise(F.col("path")).alias("from_path"),
    )
