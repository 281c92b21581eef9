"""License statements inside texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import stored
from stationflow.llm.shingles import SIMILARITY, find_passages, shingle_hashes

# Statements by which software and texts name their license, with the SPDX
# name of each: short notices, standard file headers and opening grants.
# Relatives differ in a few words, so each version and family has its own.
GNU = (("GPL", "General", ("1", "2", "3")), ("AGPL", "Affero General", ("3",)), ("LGPL", "Lesser General", ("2.1", "3")))
# Titles of the full license texts of that family, with the dates of their versions.
GNU_TITLES = (("GPL-1.0", "GENERAL", "1, February 1989"), ("GPL-2.0", "GENERAL", "2, June 1991"), ("GPL-3.0", "GENERAL", "3, 29 June 2007"),
              ("LGPL-2.1", "LESSER GENERAL", "2.1, February 1999"), ("LGPL-3.0", "LESSER GENERAL", "3, 29 June 2007"),
              ("AGPL-3.0", "AFFERO GENERAL", "3, 19 November 2007"))
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, family, versions in GNU:
        notice = f"This work is licensed under the GNU {family} Public License"
        headers = [f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {family} Public "
                   "License as published by the Free Software Foundation" for kind in ("program", "library")]
        yield from ((short, text) for text in (notice, *headers))
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            yield name, f"{notice}, version {version}."
            yield name, f"under the terms of the GNU {family} Public License version {version} as published by the Free Software Foundation"
            yield from ((name, f"{header}, either version {version} of the License, or (at your option) any later version.") for header in headers)
    yield from ((name, f"GNU {family} PUBLIC LICENSE Version {version}") for name, family, version in GNU_TITLES)


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, family in CREATIVE_COMMONS:
        for version, edition in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
            yield f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {family} {version} {edition} License."
            yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}."


TEMPLATES = (
    *_gnu_notices(),
    *_creative_commons_notices(),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "This work is licensed under the Eclipse Public License, version 1.0."),
    ("EPL-2.0", "This work is licensed under the Eclipse Public License, version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

# Tags by which source files name their licenses, alone or joined by AND and OR; exceptions follow WITH.
TAG = r"(?i)SPDX-License-Identifier:[ \t]*([(]*[a-z0-9.+-]+[)]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(]*[a-z0-9.+-]+[)]*)*)"
EXCEPTION = r"(?i)\s+WITH\s+[a-z0-9.+-]+"
# Endings that tell which later versions apply, not which license.
LATER = r"(?i)(-only|-or-later|\+)$"

# One hash per band.  A window is at most twice as long as its template, so a
# template that it holds to four fifths has a Jaccard similarity of 0.36 or
# more, and all 24 bands miss it with probability 0.00002.
BANDS = 24


def _templates(docs: DataFrame, templates: Sequence[tuple[str, str]]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(i).alias("passage"), F.lit(name).alias("license"), F.lit(text).alias("notice"))
                     for i, (name, text) in enumerate(templates)])
    table = docs.sparkSession.range(1).select(F.inline(rows)).withColumn("part", shingle_hashes(F.col("notice")))
    return table.withColumn("width", F.ceil(F.size("part") * 1.25).cast("int")).drop("notice")


def _tagged(texts: DataFrame) -> DataFrame:
    """Licenses named by tags: ``doc`` and ``license``, each of a joined expression by itself."""
    tags = texts.select("id.doc", F.explode(F.regexp_extract_all("text", F.lit(TAG), 1)).alias("tag"))
    single = tags.select("doc", F.explode(F.split(F.regexp_replace("tag", EXCEPTION, ""), r"(?i)\s+(?:AND|OR)\s+")).alias("name"))
    return single.select("doc", F.regexp_replace(F.regexp_replace("name", "[()]", ""), LATER, "").alias("license"))


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License statements that each whole text holds, wherever they stand.

    MinHash bands over overlapping windows of the text retrieve the
    templates, and exact containment of word shingles verifies each of them.
    ``templates`` are (license, text) pairs, a list made by hand.  Where all
    that a text holds of one template belongs to a better match, as with
    versions of one license, only the better one counts.  SPDX tags, too short
    for shingles, are read as they stand and have containment 1.  A statement
    counts wherever it is made, so a denied or quoted one counts as well.

    Returns the id, ``license`` and ``containment`` (of the best template),
    one row per document and license it states; other columns are ignored.
    Texts without a statement, null and empty ones have no row; a null id
    stays null; repeated rows give one row; an empty table gives an empty
    result.
    """
    table = stored(_templates(docs, templates), "templates")
    # Different texts may share an id, or have none; their matches are weighed apart.
    texts = docs.select(F.struct(F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("content")).alias("id"), F.col(text_column).alias("text"))
    found = find_passages(texts, table.drop("license"), BANDS, similarity).join(F.broadcast(table.select("passage", "license")), "passage")
    matches = found.groupBy("id").agg(F.collect_list(F.struct("license", "containment", "held")).alias("all"))

    def outdone(match: Column) -> Column:
        return F.exists("all", lambda other: (F.size(F.array_except(match["held"], other["held"])) == 0) & (
            (other["containment"] > match["containment"])
            | ((other["containment"] == match["containment"]) & (F.size(other["held"]) > F.size(match["held"])))))
    stated = matches.select(F.col("id.doc").alias("doc"), F.inline(F.filter("all", lambda match: ~outdone(match))))
    stated = stated.select("doc", "license", "containment").unionByName(_tagged(texts).withColumn("containment", F.lit(1.0)))
    return stated.groupBy(F.col("doc").alias(id_column), "license").agg(F.max("containment").alias("containment"))
