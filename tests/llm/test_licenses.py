import random

from pyspark.sql import functions as F

from auctionlake.llm.licenses import TEMPLATES, find_licenses


def test_notices_are_found_where_they_were_put(spark):
    rng = random.Random(7)
    word = lambda: rng.choice(["the", "under", "license", "version", "of", *(f"w{i}" for i in range(50))])
    rows, want = [], {}
    for i in range(150):
        text = " ".join(word() for _ in range(rng.randint(0, 300))) + "\n"
        if i % 3 == 0:
            name = rng.choice(sorted(TEMPLATES))
            notice = TEMPLATES[name].upper().split(" ")
            if len(notice) > 20:
                notice[9] = "changed"
                del notice[14]
                notice.insert(18, "added words")
            want[i] = (name, len(text), len(text) + len(" ".join(notice).rstrip(".:/()\"")))
            text += " ".join(notice) + "\n" + word()
        rows.append((i, text))
    rows += [(900, None), (901, ""), (None, "x"), (902, "the license " * 50_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit("clashing name"))
    got = find_licenses(frame).collect()
    assert {r.doc_id: (r.license, r.start, r.end) for r in got} == want
    assert len(got) == len(want) and all(r.coverage >= 0.8 for r in got)
    assert find_licenses(frame.limit(0)).count() == 0


def test_licenses_of_similar_wording_are_told_apart(spark):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License " \
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        header.format("library", "Lesser ", "2.1"): ["lgpl-header"], header.format("program", "Lesser ", "3"): ["lgpl-header"],
        header.format("library", "", "2"): ["gpl-header"], header.format("program", "Affero ", "3"): ["agpl-header"],
        "It is licensed under the GNU Lesser General Public License, version 3.": ["lgpl-3.0-reference"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0+\nint x;": ["(MIT OR Apache-2.0) AND GPL-2.0+"],
        "# SPDX-License-Identifier: BSD-4-Clause.\n": ["BSD-4-Clause"],
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = find_licenses(frame).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, names in enumerate(texts.values()) for name in names]


def test_offsets_hold_after_letters_that_grow_in_lower_case(spark):
    text = "İİİ Released under the MIT License. end"
    [found] = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert text[found.start : found.end] == "Released under the MIT License"
