"""Licence notices in texts, found by MinHash bands over overlapping windows.

Templates and texts become five-word shingles.  Short templates are compared
with every window of exactly their length, so a complete short notice agrees
with its template in every band and is always found.  For longer templates the
text is covered by overlapping windows about a quarter longer than the template.
Windows whose MinHash signature agrees with a template's in any band retrieve
it.  A window that holds four fifths of a template has a similarity of at least
0.5 with it, which the band settings below find with a probability of 0.99.
Retrieved templates are then verified: the exact share of their shingles in the
window must reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BANDS, ROWS = 16, 2  # 1 - (1 - 0.5 ** 2) ** 16 = 0.99
SHORT = 10  # shingles of a template up to which windows start at every word and have its exact length
SEGMENT = 1 << 16  # shingles whose signatures are held at a time

_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")

# Notices by SPDX identifier, as their publishers ask users to word them.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met"""),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
    be held liable for any damages arising from the use of this software."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
    License 2.0"""),
    ("Artistic-2.0", "Licensed under the Artistic License 2.0."),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring
    rights to this work."""),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in _CREATIVE_COMMONS),
    *((f"CC-{kind}-4.0", f"This work is licensed under CC {kind} 4.0.") for kind in _CREATIVE_COMMONS),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0",
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
)

_SIGNS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
_ODD = np.random.default_rng(5).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.random.default_rng(55).integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingle_hashes(text: bytes) -> np.ndarray:
    """Hash of every run of five words, in order; words are letters and digits, lower-cased."""
    words = text.lower().translate(_SIGNS).split()
    n = len(words) - SHINGLE + 1
    if n < 1:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    mixed = one[:n] * _MIX[0]
    for k in range(1, SHINGLE):
        mixed ^= (one[k:n + k] + _MIX[k]) * _MIX[k]
        mixed *= _MIX[0]
    return mixed ^ (mixed >> np.uint64(31))


def _bands(signature: np.ndarray) -> np.ndarray:
    """Band keys from signatures with one row per hash function."""
    keys = signature[::ROWS].astype(np.uint64)
    for k in range(1, ROWS):
        keys = (keys << np.uint64(32)) ^ signature[k::ROWS]
    return keys


def _signatures(shingles: np.ndarray) -> np.ndarray:
    return ((shingles[None, :] * _ODD[:, None]) >> np.uint64(32)).astype(np.uint32)


class Templates:
    """Shingles and band keys of the templates, by window step and steps in a window."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in templates]
        runs = [shingle_hashes(text.encode()) for _, text in templates]
        self.shingles = [np.unique(run) for run in runs]
        short = [name for name, s in zip(self.names, self.shingles) if not len(s)]
        if short:
            raise ValueError(f"templates of fewer than {SHINGLE} words: {short}")
        self.steps: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = {}
        for i, run in enumerate(runs):
            keys = _bands(_signatures(run).min(axis=1, keepdims=True))[:, 0]
            step, count = (1, len(run)) if len(run) <= SHORT else (-(-len(run) // 4), 5)
            self.steps.setdefault(step, {}).setdefault(count, []).append((i, keys))
        self.longest = max(step * count for step, counts in self.steps.items() for count in counts)

    def retrieve(self, shingles: np.ndarray) -> list[tuple[int, int, int]]:
        """Template, start and end of every window that agrees in some band."""
        found = []
        for base in range(0, len(shingles), SEGMENT):
            part = shingles[base:base + SEGMENT + self.longest]
            hashed = _signatures(part)
            for step, counts in self.steps.items():
                blocks = np.minimum.reduceat(hashed, np.arange(0, len(part), step), axis=1) if step > 1 else hashed
                window, held = blocks.copy(), 1
                for count, templates in sorted(counts.items()):
                    for k in range(held, min(count, blocks.shape[1])):
                        np.minimum(window[:, :-k], blocks[:, k:], out=window[:, :-k])
                    held = count
                    keys = _bands(window)
                    for i, own in templates:
                        for at in np.flatnonzero((keys == own[:, None]).any(axis=0)).tolist():
                            found.append((i, base + at * step, base + (at + count) * step))
        return found


def add_licenses(docs: DataFrame, text_column: str = "text",
                 templates: DataFrame | tuple[tuple[str, str], ...] = TEMPLATES,
                 min_share: float = 0.8, name: str = "licenses") -> DataFrame:
    """``docs`` with an array column of the notices in each text: ``license``, ``share`` and ``word``.

    ``share`` is the part of the template's shingles that the best window
    holds, ``word`` the place of that window's first word.  One entry for each
    licence, by name; null, empty and very short texts have none.  A column
    called ``name`` is replaced.  ``templates`` may be a table of ``license`` and
    ``text``, such as full licence texts; all tasks hold it in memory.
    """
    if isinstance(templates, DataFrame):
        templates = tuple((r["license"], r["text"]) for r in templates.select("license", "text").collect())
    known = Templates(templates)

    def scan(batch: pa.RecordBatch) -> list[list[dict]]:
        texts = [shingle_hashes(t.as_py() or b"") for t in batch.column("_text").cast(pa.binary())]
        ends = np.cumsum([len(t) for t in texts])
        stream = np.concatenate(texts) if texts else np.empty(0, np.uint64)
        best: list[dict[str, tuple[float, int]]] = [{} for _ in texts]
        for i, start, end in set(known.retrieve(stream)):
            own = known.shingles[i]
            first, last = np.searchsorted(ends, [start, min(end, len(stream)) - 1], "right")
            for d in range(first, last + 1):  # a window may reach from one text into the next
                left = ends[d] - len(texts[d])
                part = stream[max(start, left):min(end, ends[d])]
                share = float(np.isin(own, part).mean())
                if share >= min_share:
                    rank = (share, -int(max(start, left) - left))
                    best[d][known.names[i]] = max(best[d].get(known.names[i], (0.0, 0)), rank)
        return [[{"license": n, "share": s, "word": -w} for n, (s, w) in sorted(b.items())] for b in best]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(scan(batch), pa.list_(pa.struct([("license", pa.string()), ("share", pa.float64()),
                                                              ("word", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), found], names=["_doc", "_found"])

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != name])
    held = docs.select(others.alias("_doc"), F.col(text_column).alias("_text"))
    entry = "array<struct<license: string, share: double, word: bigint>>"
    schema = held.select("_doc", F.lit(None).cast(entry).alias("_found")).schema
    return held.mapInArrow(add, schema).select("_doc.*", F.col("_found").alias(name))
