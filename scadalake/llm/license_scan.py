"""Finds the licence of every file from its own words or from the folder it lies in.

An SPDX tag names the licence. Otherwise the parts of a file that speak of
licensing are compared with the full licence texts and the usual notices, by
the cosine of their TF-IDF vectors: its lines, its paragraphs, its comment
header as one piece, and licence files as a whole. A version number that a notice
states goes before that of the text it resembles. Files without a notice inherit
the licence of the nearest folder above them that has a licence file. If none of
that folder's licence files is recognised, its licence is unknown.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scadalake import storage

_GNU = "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
_GNU_ONLY = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} version {2} as published by the Free Software Foundation."
_GNU_SHORT = "This work is licensed under the GNU {1}, version {2}."
_CC = [
    "Licensed under CC {0} 4.0.",
    "This work is licensed under a Creative Commons {1} 4.0 International License.",
    "Creative Commons {1} 4.0 International Public License",
]


def _gnu(name: str, version: str) -> list[str]:
    what = "library" if name.startswith(("Lesser", "Library")) else "program"
    return [notice.format(what, name, version) for notice in (_GNU, _GNU_ONLY, _GNU_SHORT)]


def _creative_commons(code: str, name: str) -> list[str]:
    return [notice.format(code, name) for notice in _CC]


# Usual notices, by SPDX identifier. The full texts lie in the folder ``licences``.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    ],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.\-][^/]*)?$"
MIN_COSINE = 0.7
UNKNOWN = "unknown"

_SPEAKS_OF_LICENSING = r"(?i)licen[cs]|permission|permitted|redistribut"
_SPEAKS = re.compile(_SPEAKS_OF_LICENSING)
_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.\-]*[A-Za-z0-9])?\+?\)*"
_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)")
# The version that a notice states for its licence, and those in the names of licences.
_STATED = re.compile(r"(?i)licen[cs]e(?:\W+as published by the free software foundation)?[^0-9]{0,25}?([0-9]+(?:\.[0-9]+)?)")
_VERSIONED = re.compile(r"(.*)-([0-9.]+)$")
_LONGEST_NOTICE = 1_500
_VERSION_RANGE = re.compile(r"(?<=[0-9])(?:-only|-or-later|\+)")
# The lower-case words of a text; version numbers stay whole.
_TERM = re.compile(r"[a-z0-9]+(?:(?<=[0-9])\.(?=[0-9])[a-z0-9]+)*")
_COMMENT = re.compile(r"\s*(?:#|//|/\*|\*|--|;|%|<!--|\"\"\"|\'\'\')")
_OPENS, _CLOSES = re.compile(r"\s*(?:/\*|<!--|\"\"\"|\'\'\')"), re.compile(r"\*/|-->|\"\"\"|\'\'\'")


class _Notices:
    """The vectors of all notices and licence texts. Words that few of them hold weigh more."""

    def __init__(self) -> None:
        texts = [(name, notice) for name, own in NOTICES.items() for notice in own]
        folder = resources.files("scadalake.llm") / "licences"
        texts += sorted((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in folder.iterdir())
        self.names = [name for name, _ in texts]
        terms = [Counter(_TERM.findall(text.lower())) for _, text in texts]
        held = Counter(term for own in terms for term in own)
        self.place = {term: at for at, term in enumerate(held)}
        self.weights = 1 / np.log2(1.0 + np.array(list(held.values())))
        self.vectors = np.zeros((len(held), len(texts)))
        for at, own in enumerate(terms):
            self.vectors[[self.place[term] for term in own], at] = list(own.values())
        self.vectors *= self.weights[:, None]
        self.vectors /= np.linalg.norm(self.vectors, axis=0)

    def nearest(self, text: str) -> tuple[float, str]:
        """The highest cosine, negative, and the licence it belongs to."""
        terms = Counter(_TERM.findall(text.lower()))
        known = [(self.place[term], times) for term, times in terms.items() if term in self.place]
        if not known:
            return 0.0, ""
        place, times = map(np.array, zip(*known))
        own = times * self.weights[place]
        others = sum(times * times for term, times in terms.items() if term not in self.place)
        cosine = (own @ self.vectors[place] / np.sqrt(own @ own + others)).round(9)
        return min(zip((-cosine).tolist(), self.names))


def _as_stated(name: str, notice: str) -> str:
    """A licence's name with the version that a short notice states, if it states another one."""
    versioned = _VERSIONED.match(name)
    if not versioned or len(notice) > _LONGEST_NOTICE:
        return name
    stated = {float(version) for version in _STATED.findall(" ".join(re.sub(r"[#*/;%]", " ", notice).split()))}
    return name if not stated or float(versioned[2]) in stated else f"{versioned[1]}-{min(stated)}"


def _parts(text: str, whole: bool) -> set[str]:
    """The parts of a text to compare: lines, paragraphs, the comment header, and all of it for licence files."""
    parts, header, paragraph = {text} if whole else set(), [], []
    leading, inside, kind = True, False, False
    for line in [*text.split("\n"), ""]:
        comment = inside or bool(_COMMENT.match(line))
        opened = None if inside else _OPENS.match(line)
        inside = (inside or bool(opened)) and not _CLOSES.search(line, opened.end() if opened else 0)
        leading &= comment or not line.strip()
        if leading:
            header.append(line)
        if comment != kind or not _TERM.search(line.lower()):
            parts.add(" ".join(paragraph))
            paragraph = []
        kind = comment
        paragraph.append(line)
        parts.add(line)
    parts.add(" ".join(header))
    return {part for part in parts if _SPEAKS.search(part)}


def notices_found(files: DataFrame, path: str = "path", text: str = "text", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per path with a notice, the nearest licence and its cosine, as (path, license, score).

    An SPDX tag counts as a cosine of 1 and goes before all else; it may name
    several licences. Of equally near licences the first by name is taken.
    """
    notices = _Notices()
    licence_file = re.compile(LICENCE_FILE)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[float, str]] = {}
        for batch in batches:
            rows = []
            for own_path, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = own.as_py()
                if tag := _TAG.search(own):
                    rows.append((own_path, _VERSION_RANGE.sub("", tag[1]), 1.0))
                    continue
                best = (0.0, "")
                for part in _parts(own, bool(licence_file.search(own_path))):
                    found = known.get(part)
                    if not found:
                        cosine, name = notices.nearest(part)
                        found = cosine, _as_stated(name, part) if -cosine >= min_cosine else name
                    if len(part) < 200 and len(known) < 10_000:
                        known[part] = found
                    best = min(best, found)
                if -best[0] >= min_cosine:
                    rows.append((own_path, best[1], -best[0]))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(own, kind) for own, kind in zip(columns, (pa.string(), pa.string(), pa.float64()))], ["path", "license", "score"])

    texts = files.select(F.col(path).cast("string").alias("path"), F.col(text).cast("string").alias("text"))
    texts = texts.where(F.col("path").isNotNull() & F.col("text").rlike(_SPEAKS_OF_LICENSING))
    found = texts.mapInArrow(scan, "path string, license string, score double")
    best = found.groupBy("path").agg(F.min(F.struct((-F.col("score")).alias("least"), "license")).alias("best"))
    return best.select("path", "best.license", (-F.col("best.least")).alias("score"))


def file_licences(files: DataFrame, path: str = "path", text: str = "text", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per path: its licence, the cosine of its own notice, and the folder it inherits from, if any.

    Paths are separated by ``/``. Several licences in one folder are joined by
    OR; a GPL text next to an LGPL one belongs to the latter. Files without a
    licence file in any folder above have a null licence. Rows that share a path get the same result, once;
    rows without a path are left out.
    """
    own = storage.materialize(notices_found(files, path, text, min_cosine), "licence-notices")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    paths = files.where(F.col(path).isNotNull()).select(F.col(path).cast("string").alias("path")).distinct().withColumn("folder", folder)
    licence_files = paths.where(F.col("path").rlike(LICENCE_FILE)).join(own, "path", "left")
    licensed = licence_files.groupBy(F.col("folder").alias("above")).agg(F.array_sort(F.collect_set("license")).alias("names"))
    lesser = F.exists("names", lambda name: name.startswith("LGPL-"))
    names = F.filter("names", lambda name: ~(lesser & name.startswith("GPL-")))
    licensed = licensed.select("above", F.coalesce(F.nullif(F.array_join(names, " OR "), F.lit("")), F.lit(UNKNOWN)).alias("inherited"))

    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda depth: F.array_join(F.slice(steps, 1, depth), "/"))
    folders = paths.select("folder").distinct().select("folder", F.posexplode(above).alias("depth", "above"))
    nearest = folders.join(licensed, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "inherited")).alias("nearest"))
    inherits = F.col("license").isNull()
    return (
        paths.join(own, "path", "left")
        .join(nearest, "folder", "left")
        .select(
            "path",
            F.coalesce("license", "nearest.inherited").alias("license"),
            "score",
            F.when(inherits, F.col("nearest.above")).alias("inherited_from"),
        )
    )
