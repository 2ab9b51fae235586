"""Licence notices in documents.

A text is cut into overlapping windows of shingles, in one size per size class of the templates, so that some window
holds any notice whole. MinHash bands of one row each retrieve the templates that may be in a window; there are as many
bands as it takes to miss a notice with a probability below MISS. Retrieved templates are then checked exactly, by the share
of their shingles that the window holds. Notices of one line have templates of their own, with pairs of words as shingles.
Where one of them is found, the line is read for the exact name and version, which so few words don't tell apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm.license_names import NOTICE_NAMES, named_licenses
from lumenflow.llm.words import SHINGLE_WORDS, WordHashes, mix, run_hashes
from lumenflow.sources.tables import table_path

MIN_CONTAINMENT = 0.75
MISS = 1e-6
FOUND_SCHEMA = "doc_id long, license string, containment double, position long"
NOTICE_SHINGLE_WORDS = 2
_WORDS = re.compile(r"[^\W_]+(?:[.'-][^\W_]+)*")
_PARTS = re.compile(r"[^\W_]+")

#: Headers and terms of usual licenses, by SPDX identifier and form. The words in braces tell a license from its relatives:
#: without them, nothing is found.
TEMPLATES = {
    "MIT (permission)": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    "Apache-2.0 (header)": """you may not use this file except in compliance with the License. You may obtain a copy of the
        License at http://www.apache.org/licenses/{LICENSE-2.0} Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS""",
    "Apache-2.0 (terms)": """Apache License {Version 2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR
        USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions.""",
    **{f"{name} (header)": f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the
        {{GNU {kind}General Public}} License as published by the Free Software Foundation"""
       for name, work, kind in (("GPL", "program", ""), ("LGPL", "library", "Lesser "), ("AGPL", "program", "Affero "))},
    **{f"{name} (terms)": f"""{{GNU {kind}GENERAL PUBLIC}} LICENSE {{Version {version}}}, {date} Free Software Foundation, Inc. Everyone is permitted to copy and
        distribute verbatim copies of this license document, but changing it is not allowed."""
       for name, kind, version, date in (
           ("GPL-2.0", "", "2", "June 1991 Copyright (C) 1989, 1991"),
           ("GPL-3.0", "", "3", "29 June 2007 Copyright (C) 2007"),
           ("LGPL-2.1", "LESSER ", "2.1", "February 1999 Copyright (C) 1991, 1999"),
           ("LGPL-3.0", "LESSER ", "3", "29 June 2007 Copyright (C) 2007"),
           ("AGPL-3.0", "AFFERO ", "3", "19 November 2007 Copyright (C) 2007"))},
    "BSD (conditions)": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    "BSD-3-Clause (endorsement)": """nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission""",
    "ISC (permission)": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "MPL-2.0 (header)": """This Source Code Form is subject to the terms of the Mozilla Public License, {v. 2.0}. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/""",
    "EPL-2.0 (header)": """This program and the accompanying materials are made available under the terms of the Eclipse Public
        License {2.0} which is available at""",
    "BSL-1.0 (permission)": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license""",
    "Zlib (permission)": """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions""",
    "Unlicense (dedication)": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
}

#: One-line notices: what comes before a license's name, and the name.
NOTICES = {f"{before} {name}": f"{before} {name}" for name in NOTICE_NAMES
           for before in ("under", "under the", "license", "license identifier")} | {
    "Creative Commons address": "creativecommons org licenses by"}


def notice_words(text: str | None) -> list[str]:
    """Lower-cased words of a text without the punctuation around them."""
    return _WORDS.findall(text.lower()) if text else []


def word_shingles(words: list[str], hashes: WordHashes, length: int = SHINGLE_WORDS) -> np.ndarray:
    return run_hashes(hashes.of([w.encode("utf-8", "replace") for w in words]), length)


def notice_shingles(text: str | None, hashes: WordHashes, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Shingles of a text in order."""
    return word_shingles(notice_words(text), hashes, length)


def decisive_shingles(template: str, hashes: WordHashes) -> list[np.ndarray]:
    """For each part of a template in braces, the shingles that hold it whole."""
    shingles, parts, at, groups = notice_shingles(template, hashes), re.split("[{}]", template), 0, []
    for number, part in enumerate(parts):
        end = at + len(notice_words(part))
        if number % 2:
            groups.append(shingles[max(0, end - SHINGLE_WORDS):at + 1])
        at = end
    return groups


class TemplateIndex:
    """MinHash bands of the templates, by size class."""

    def __init__(self, templates: dict[str, str], length: int = SHINGLE_WORDS):
        hashes = WordHashes()
        self.shingles = {name: np.unique(notice_shingles(text, hashes, length)) for name, text in templates.items()}
        if short := [name for name, shingles in self.shingles.items() if not len(shingles)]:
            raise ValueError(f"templates of fewer than {length} words: {short}")
        self.decisive = {name: decisive_shingles(text, hashes) for name, text in templates.items()}
        classes: dict[int, list[str]] = {}
        for name, shingles in self.shingles.items():
            classes.setdefault(1 << (len(shingles) - 1).bit_length(), []).append(name)
        self.classes = []
        for size, names in sorted(classes.items()):
            # A template of one shingle is found by its hash. For others: the fewest shingles that a template of the class shares with a window, over the most they have together.
            smallest = size // 2 + 1 if size > 1 else 1
            shared = MIN_CONTAINMENT * smallest
            bands = math.ceil(math.log(MISS) / math.log(1 - shared / (2 * size + smallest - shared))) if size > 1 else 1
            keys = np.concatenate([self.keys(self.band_hashes(self.shingles[n], bands).min(axis=1, keepdims=True))[:, 0]
                                   for n in names])
            owner = np.repeat(np.arange(len(names)), bands)
            order = np.argsort(keys)
            self.classes.append((size, bands, names, keys[order], owner[order]))
        self.used = np.unique(np.concatenate(list(self.shingles.values())))

    @staticmethod
    def band_hashes(shingles: np.ndarray, bands: int) -> np.ndarray:
        """Each shingle's hash under the function of each band, a row per band."""
        factor = mix(np.arange(1, bands + 1, dtype=np.uint64)[:, None]) | np.uint64(1)
        return (shingles[None, :] ^ mix(factor)) * factor

    @staticmethod
    def keys(least: np.ndarray) -> np.ndarray:
        """Least hashes told apart by their band."""
        return least ^ mix(np.arange(1, len(least) + 1, dtype=np.uint64)[:, None])

    def find(self, shingles: np.ndarray) -> list[tuple[str, float, int]]:
        """(template, containment, first word) of the templates in a text, each at its best window."""
        best: dict[str, tuple[float, int]] = {}
        for name, share, place, _ in self.matches(shingles):
            if share > best.get(name, (0, 0))[0]:
                best[name] = (share, place)
        return [(name, share, place) for name, (share, place) in best.items()]

    def matches(self, shingles: np.ndarray) -> Iterator[tuple[str, float, int, int]]:
        """(template, containment, first shingle, last shingle) of every window that holds a template."""
        at = np.minimum(np.searchsorted(self.used, shingles), len(self.used) - 1)
        at = np.flatnonzero(self.used[at] == shingles)
        if not len(at):
            return
        # Only blocks with a shingle of some template can share a least hash with one. The last is filled up with its end.
        largest = self.classes[-1][0]
        live = np.unique(at // largest)
        taken = np.minimum((live[:, None] * largest + np.arange(largest)).ravel(), len(shingles) - 1)
        least, width = self.band_hashes(shingles[taken], max(bands for _, bands, *_ in self.classes)), 1
        for size, bands, names, keys, owner in self.classes:
            while width < size:
                least, width = np.minimum(least[:, ::2], least[:, 1::2]), 2 * width
            blocks = self.keys(least[:bands])
            at = np.minimum(np.searchsorted(keys, blocks), len(keys) - 1)
            hits = keys[at] == blocks
            # The least hash of a window is that of one of its two blocks.
            for block in np.flatnonzero(hits.any(axis=0)):
                found = {int(o) for key in blocks[hits[:, block], block]
                         for o in owner[np.searchsorted(keys, key):np.searchsorted(keys, key, side="right")]}
                place = int(live[block * size // largest]) * largest + block * size % largest
                for first in {max(0, place - size), place}:
                    window = shingles[first:first + 2 * size]
                    for name in (names[o] for o in found):
                        mine = self.shingles[name]
                        places = np.flatnonzero(np.isin(window, mine))
                        share = len(np.unique(window[places])) / len(mine)
                        if share >= MIN_CONTAINMENT and all(np.isin(group, window).any() for group in self.decisive[name]):
                            yield name, share, int(first + places[0]), int(first + places[-1])


class LicenseIndex:
    """The templates of long notices and those of one line."""

    def __init__(self, templates: dict[str, str] = TEMPLATES, notices: dict[str, str] = NOTICES):
        self.long = TemplateIndex(templates)
        self.short = TemplateIndex(notices, NOTICE_SHINGLE_WORDS)

    def short_notices(self, words: list[str], hashes: WordHashes) -> Iterator[tuple[str, float, int]]:
        """(license, containment, first word) of the one-line notices. A notice has the containment of the best template in it."""
        found = list(self.short.matches(word_shingles(_PARTS.findall(" ".join(words)), hashes, NOTICE_SHINGLE_WORDS)))
        if not found:
            return
        word_of = np.repeat(np.arange(len(words)), [len(_PARTS.findall(word)) for word in words])
        share, first, last = np.array([match[1:] for match in found]).T
        first, last = word_of[first.astype(int)], word_of[last.astype(int) + NOTICE_SHINGLE_WORDS - 1]
        for name, begin, end in named_licenses(words):
            here = share[(first <= end) & (last >= begin)]
            if len(here):
                yield name, float(here.max()), begin

    def find(self, text: str | None, hashes: WordHashes) -> list[tuple[str, float, int]]:
        """(license, containment, first word) of the notices of any length in a text, each at its best place."""
        words = notice_words(text)
        named: dict[str, tuple[float, int]] = {}
        for name, share, place in self.short_notices(words, hashes):
            if share > named.get(name, (0, 0))[0]:
                named[name] = (share, place)
        return [(name, *found) for name, found in named.items()] + self.long.find(word_shingles(words, hashes))


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """(doc_id, license, containment, position): a row per document and license or template found in it.

    A license named in a notice of one line stands under its SPDX identifier, a template also with its form. ``position`` is the
    word at which the best match begins, the earliest among equals. Missing and empty texts hold no notice, repeated
    rows give repeated results and further columns are ignored.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenseIndex(templates))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.DataFrame([(doc_id, *found) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                                for found in index.value.find(text, hashes)],
                               columns=["doc_id", "license", "containment", "position"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, FOUND_SCHEMA)


def documents_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the whole documents table."""
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))
