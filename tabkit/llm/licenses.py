"""Licence notices in texts: winnowed fingerprints find candidates, banded alignment measures them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.words import gram_hashes, word_hashes
from tabkit.sources.tables import read_table

_GRANT = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU = {
    "GPL": ("General Public License", ("1", "2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices(title: str, version: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under the GNU {title}, version {version}.",
        *(_GRANT.format(thing, title, version) for thing in ("program", "library")),
    )


#: Notices as their authors ask them to be written, by SPDX name.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    # the opening that both share
    "BSD-2-Clause OR BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "LGPL-2.0": _gnu_notices("Library General Public License", "2"),
    **{f"{name}-{v if '.' in v else v + '.0'}": _gnu_notices(title, v) for name, (title, versions) in _GNU.items() for v in versions},
    **{
        f"CC-{short}-{v}": (f"Licensed under CC {short} {v}.", f"Creative Commons {title} {v} {'International' if v == '4.0' else 'Unported'} License")
        for short, title in _CC.items()
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
    },
}


def full_texts() -> dict[str, str]:
    """Whole licences by SPDX name."""
    folder = files("tabkit.llm") / "license_texts"
    texts = {path.name.removesuffix(".txt"): path.read_text("utf-8") for path in folder.iterdir() if path.name.endswith(".txt")}
    # the Affero licence is version 3 of the general one under its own name, with another section 13
    return texts | {"AGPL-3.0": re.sub(r"(?i)GNU (?=General Public License)", "GNU Affero ", texts["GPL-3.0"])}


def all_templates() -> dict[str, tuple[str, ...]]:
    """Notices and whole licences by SPDX name."""
    texts = full_texts()
    return {name: (*NOTICES.get(name, ()), *([texts[name]] if name in texts else [])) for name in sorted({*NOTICES, *texts})}


#: A notice needs each of these that its template has: they name the licence and its version.
_NAMING = re.compile(rb"v?[0-9]+|mit|apache|mozilla|gnu|cc|creative|commons|by|attribution|lesser|affero|nc|sa|nd|noncommercial|sharealike|noderivatives")
#: None of these may stand in a notice whose template lacks it, as they name another licence.
_VARIANTS = (b"lesser", b"affero", b"nc", b"sa", b"nd", b"noncommercial", b"sharealike", b"noderivatives", b"noderivs")
_IN_BODIES = 5  # from here on, these also tell whole licences apart
NOTICE_WORDS = 100  # longer templates are whole licences
LEAST_PRINTS = 0.2  # of a template's fingerprints: a text with four fifths of its words has more
GRAM, WINDOW, BAND = 3, 2, 8
_OTHER = bytes(c for c in range(128) if not chr(c).isalnum())
_FOLD = bytes.maketrans(bytes(range(65, 91)) + _OTHER, bytes(range(97, 123)) + b" " * len(_OTHER))
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")


def _split(text: str | None) -> list[bytes]:
    """The runs of letters and digits."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _variants(tokens: np.ndarray) -> np.ndarray:
    """Which of the words that name variants are among ``tokens``."""
    return np.isin(word_hashes(list(_VARIANTS)), tokens)


def winnow(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and their places: the smallest hash of each window of neighbouring word triples."""
    grams = gram_hashes(tokens, GRAM)
    if len(grams) < WINDOW:
        return grams, np.arange(len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return grams[places], places


class TemplateIndex(NamedTuple):
    """Templates as words, and their fingerprints sorted by hash with template and place."""

    names: list[str]
    tokens: list[np.ndarray]
    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    needed: np.ndarray  # fingerprints that a text must share with each template
    naming: list[tuple[np.ndarray, np.ndarray]]  # words that name the licence, and how often each occurs

    def names_it(self, owner: int, span: np.ndarray) -> bool:
        """Whether the words of ``span`` name the template's licence and no variant of it."""
        template = self.tokens[owner]
        first = _IN_BODIES if len(template) > NOTICE_WORDS else 0
        words, counts = self.naming[owner]
        return np.array_equal(_variants(span)[first:], _variants(template)[first:]) and all(
            np.count_nonzero(span == word) >= n for word, n in zip(words, counts)
        )


def index_templates(templates: dict[str, tuple[str, ...]]) -> TemplateIndex:
    names = [name for name, notices in templates.items() for _ in notices]
    split = [_split(notice) for notices in templates.values() for notice in notices]
    tokens = [word_hashes(t) for t in split]
    naming = [np.unique(word_hashes([w for w in t if len(t) <= NOTICE_WORDS and _NAMING.fullmatch(w)]), return_counts=True) for t in split]
    prints = [winnow(t) for t in tokens]
    hashes = np.concatenate([h for h, _ in prints])
    owners = np.repeat(np.arange(len(prints)), [len(h) for h, _ in prints])
    places = np.concatenate([p for _, p in prints])
    order = np.lexsort((places, owners, hashes))
    needed = np.array([max(1, int(LEAST_PRINTS * len(h))) for h, _ in prints])
    return TemplateIndex(names, tokens, hashes[order], owners[order], places[order], needed, naming)


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words of ``template`` found in order in ``text`` near the diagonal ``shift``; their first and last place there."""
    width, start = 2 * band + 1, shift - band
    places = np.arange(start, start + len(template) + width)
    inside = (places >= 0) & (places < len(text))
    near = np.where(inside, text[np.clip(places, 0, len(text) - 1)], np.uint64(0))
    # a state is one number: matched words, then how early the first is, then how late the last
    one, part = 1 << 42, (1 << 21) - 1
    above = np.zeros(width + 1, dtype=np.int64)
    for i, word in enumerate(template):
        row = above[1:].copy()
        hit = np.flatnonzero((near[i : i + width] == word) & inside[i : i + width])
        if len(hit):
            before, place = above[hit], hit + i
            begun = np.where(before > 0, before, (part - place) << 21)
            row[hit] = np.maximum(row[hit], ((begun + one) & ~part) | place)
        np.maximum.accumulate(row, out=above[:width])
        above[width] = 0
    best = int(above.max())
    return best >> 42, start + part - (best >> 21 & part), start + (best & part)


def scan_text(text: str | None, index: TemplateIndex, least: float) -> list[dict]:
    """Notices in a text whose matched share of the template reaches ``least``; the fullest wins where two overlap."""
    tokens = word_hashes(_split(text))
    hashes, places = winnow(tokens)
    low, high = np.searchsorted(index.hashes, hashes, "left"), np.searchsorted(index.hashes, hashes, "right")
    hits = high - low
    if not hits.any():
        return []
    entries = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
    owners, shifts = index.owners[entries], np.repeat(places, hits) - index.places[entries]
    found = []
    for owner in np.flatnonzero(np.bincount(owners, minlength=len(index.tokens)) >= index.needed):
        template, own = index.tokens[owner], np.sort(shifts[owners == owner])
        band, tried = max(BAND, len(template) // 16), None
        close = np.searchsorted(own, own + band, "right") - np.searchsorted(own, own - band, "left")
        for shift in own[close >= index.needed[owner]].tolist():
            if tried is not None and shift - tried <= band // 2:
                continue  # the last alignment's band holds this diagonal
            tried = shift
            matched, first, last = align(template, tokens, shift, band)
            if matched >= least * len(template) and index.names_it(owner, tokens[first : last + 1]):
                found.append((matched, matched / len(template), -first, last, index.names[owner]))
    spans, kept = [m.span() for m in _WORD.finditer(text)], []
    for matched, coverage, first, last, name in sorted(found, reverse=True):
        start, end = spans[-first][0], spans[last][1]
        if all(end <= k["start"] or start >= k["end"] for k in kept):
            kept.append({"license": name, "coverage": coverage, "start": start, "end": end})
    return sorted(kept, key=lambda k: k["start"])


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, least: float = 0.8) -> DataFrame:
    """``docs`` (with ``text``) plus ``notices``: licence, coverage (share of the template's words), start and end of each.

    The winnowed fingerprints of the templates form an inverted index, sent to
    every task; it is as small as the templates.  A text that shares a run of
    four words with a notice, or enough of them with a whole licence, is aligned
    with it word by word, near the shared runs' diagonal.  The words that name a
    licence, its variant and its version must be there.  Places are code points,
    end exclusive.  Missing and empty texts have no notices.  ``templates`` are
    all known notices and licences unless others are given.
    """
    index = docs.sparkSession.sparkContext.broadcast(tuple(index_templates(templates or all_templates())))

    @F.pandas_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = TemplateIndex(*index.value)
        for texts in batches:
            yield pd.Series([scan_text(text, known, least) for text in texts])

    return docs.withColumn("notices", scanned("text"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", F.size("notices").alias("n_notices"), "notices")
