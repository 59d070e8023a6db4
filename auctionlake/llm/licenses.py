"""Finding license notices: an index of template fingerprints, then banded alignment."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

GRAM = 3
WINDOW = 3
BAND = 8
TOKEN = re.compile(r"\w+")
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]*\w\+?\)*(?: (?:AND|OR|WITH) \(*[\w.+:-]*\w\+?\)*)*)")
# Words that alone tell licenses of one wording apart: a notice has those of its template, and no others.
TELLING = {"lesser", "affero"}

# Common short notices, file headers and openings of long license texts, as their licenses word them.
TEMPLATES = {
    "mit-reference": "Released under the MIT License.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:",
    "apache-2.0-reference": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl-2.0-reference": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3.0-reference": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version.",
    "lgpl-2.1-reference": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3.0-reference": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "agpl-3.0-reference": "This work is licensed under the GNU Affero General Public License, version 3.",
    "lgpl-header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
    "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
    "option) any later version.",
    "agpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
    "any later version.",
    "gpl-text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. Everyone is "
    "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    "lgpl-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. "
    "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    "agpl-text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc. "
    "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    "apache-2.0-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
    "REPRODUCTION, AND DISTRIBUTION",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
    "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
    "commercial or non-commercial, and by any means.",
    "cc0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
    "this software to the public domain worldwide. This software is distributed without any warranty.",
    "epl-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
    "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
    "which is available at https://www.eclipse.org/legal/epl-2.0/",
    "zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
    "it and redistribute it freely, subject to the following restrictions:",
    "bsl-1.0": "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
    "http://www.boost.org/LICENSE_1_0.txt)",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
}


class Match(NamedTuple):
    """A template found in tokens ``first`` to ``last`` of a text."""

    license: str
    matched: int
    coverage: float
    first: int
    last: int


def winnowed(grams: list[int]) -> list[int]:
    """Positions of the smallest value of each window, the rightmost of equals."""
    starts = range(max(1, len(grams) - WINDOW + 1)) if grams else range(0)
    return sorted({min(range(s, min(s + WINDOW, len(grams))), key=lambda i: (grams[i], -i)) for s in starts})


class TemplateIndex:
    """Winnowed fingerprints of templates: gram to the places where templates have it."""

    def __init__(self, templates: Mapping[str, str]) -> None:
        self.templates = {name: TOKEN.findall(text.lower()) for name, text in sorted(templates.items())}
        words = sorted({word for tokens in self.templates.values() for word in tokens})
        self.ids = {word: number for number, word in enumerate(words, 1)}
        self.places: dict[tuple[int, ...], list[tuple[str, int]]] = defaultdict(list)
        for name, tokens in self.templates.items():
            ids = [self.ids[word] for word in tokens]
            grams = [tuple(ids[i : i + GRAM]) for i in range(len(ids) - GRAM + 1)]
            for at in winnowed([xxhash.xxh64_intdigest(repr(gram)) for gram in grams]):
                self.places[grams[at]].append((name, at))

    def find(self, tokens: list[str], min_coverage: float) -> list[Match]:
        """Non-overlapping templates of which at least that share is in the tokens, in order."""
        ids = np.fromiter(map(self.ids.get, tokens, repeat(0)), np.int64, len(tokens))
        known = ids > 0
        runs = np.flatnonzero(known[: 1 - GRAM] & known[1 : 2 - GRAM or None] & known[GRAM - 1 :]) if len(ids) >= GRAM else []
        diagonals = defaultdict(set)
        for at in runs:
            for name, place in self.places.get(tuple(ids[at : at + GRAM].tolist()), ()):
                diagonals[name].add(int(at) - place)
        found = []
        for name, starts in diagonals.items():
            last = None
            for start in sorted(starts):
                if last is None or start - last > BAND:
                    match = self.align(name, ids, start)
                    telling = TELLING.intersection(tokens[match.first : match.last + 1])
                    if match.coverage >= min_coverage and telling == TELLING.intersection(self.templates[name]):
                        found.append(match)
                    last = start
        chosen: list[Match] = []
        end_of = np.zeros(len(tokens) + 1, bool)
        for match in sorted(found, key=lambda m: (-m.matched, -m.coverage, m.first, m.license)):
            if not end_of[match.first : match.last + 1].any():
                end_of[match.first : match.last + 1] = True
                chosen.append(match)
        return sorted(chosen, key=lambda m: m.first)

    def align(self, name: str, ids: np.ndarray, start: int) -> Match:
        """Best local alignment of a template with the text near one diagonal.

        A match scores 2, a replaced, missing or added word -1. Only cells within ``BAND``
        words of the diagonal are filled, so the cost is linear in the template.
        """
        template = [self.ids[word] for word in self.templates[name]]
        low, width = start - BAND, 2 * BAND + 1
        near = ids[max(0, low) : max(0, low + len(template) + width)].tolist()
        text = [-1] * max(0, -low) + near
        text += [-1] * (len(template) + width - len(text))
        none = (0, 0, 0)  # score, matched, first token
        above, best, end = [none] * (width + 1), none, 0
        for row, token in enumerate(template):
            here = [none] * (width + 1)
            for offset in range(width):
                at = row + offset
                score, matched, first = above[offset]
                equal = text[at] == token
                cell = (score + 2, matched + 1, first if score else low + at) if equal else (score - 1, matched, first)
                skipped, added = above[offset + 1], here[offset - 1] if offset else none
                cell = max(cell, (skipped[0] - 1, *skipped[1:]), (added[0] - 1, *added[1:]), key=lambda c: c[0])
                here[offset] = cell if cell[0] > 0 else none
                if cell[0] > best[0]:
                    best, end = cell, low + at
            above = here
        return Match(name, best[1], best[1] / len(template), best[2], end)


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, min_coverage: float = 0.8) -> DataFrame:
    """License notices in ``docs`` (doc_id, text), one row per notice found.

    Columns: doc_id, license (the template's name, or what an SPDX line names, such as
    "MIT OR Apache-2.0"), coverage (share of the template's words
    matched), matched (their number), start and end (code points in the text, end exclusive).
    Fingerprints find templates that share a run of five words; alignment then allows for
    changed, missing and added words. Where notices overlap, the longest match stays.
    Of long license texts, such as the GPL's, only the opening is a template.

    Templates of fewer than three words match nothing. Null and empty texts have no notice.
    Repeated rows each give their rows. Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for m in SPDX.finditer(text or ""):
                    rows.append((doc_id, m[1], 1.0, len(TOKEN.findall(m[0])), *m.span()))
                found = index.find(list(map(str.lower, TOKEN.findall(text or ""))), min_coverage)
                if found:
                    spans = [m.span() for m in TOKEN.finditer(text)]
                    rows += [(doc_id, m.license, m.coverage, m.matched, spans[m.first][0], spans[m.last][1]) for m in found]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["doc_id", "license", "coverage", "matched", "start", "end"]
    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, coverage double, matched long, start long, end long"
    )
