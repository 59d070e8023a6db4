import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from auctionlake.llm.components import connected
from auctionlake.llm.simhash import near_duplicate_groups, near_links, simhash


def plain_simhash(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in words).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_matches_plain_count_of_bits():
    for text in ("", " \t\n", "One", "a b c", "A b\tC d\ve É f g", "x " * 50, "é ß 漢字 a b c d e"):
        assert simhash(text.encode(), 4) == plain_simhash(text, 4)


def test_links_equal_all_pairs(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        values.add(base)
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                base ^= 1 << bit
            values.add(base)
    signed = sorted(int(v) for v in np.array(list(values), np.uint64).view(np.int64))
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    found = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert {tuple(r) for r in found} == want
    assert len(found) <= 2 * len(want)


def test_groups_of_chains_hubs_and_cycles(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    links += [(rng.randint(300, 500), rng.randint(300, 500)) for _ in range(90)]
    rng.shuffle(links)
    want = groups_of(links, {n for link in links for n in link})
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "short"), (1004, "short"), (None, "short"), (1004, "short")]
    for i in range(20):
        words = [f"w{rng.randint(0, 999)}" for _ in range(300)]
        for j in range(5):
            rows.append((i * 10 + j, " ".join(words)))
            words[rng.randrange(300)] = "changed"
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clashing name"))
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    prints = {i: plain_simhash(t or "", 4) for i, t in rows if i is not None}
    ids = list(prints)
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = groups_of(links, ids)
    for r in got:
        assert r.component_id == (1003 if r.doc_id is None else want[r.doc_id])
        assert r.doc_id is None or r.fingerprint % (1 << 64) == prints[r.doc_id]


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
