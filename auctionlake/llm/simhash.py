"""SimHash near-duplicate groups: fingerprints, a grid range join, connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake.llm.components import connected
from auctionlake.operators.joins import small
from auctionlake.session import fixed

HASH_SEED = 42
BITS_CHUNK = 1 << 15


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """XXH64 of every word shingle of an ASCII-lowercased UTF-8 text, repeats included.

    Words are runs of anything but ASCII whitespace. A text of fewer words is one
    shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: 1 - shingle_words].tolist(), ends[shingle_words - 1 :].tolist(), strict=True)
    return np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is 1 where it is set in over half the shingle hashes."""
    hashes = shingle_hashes(text, shingle_words)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BITS_CHUNK):
        chunk = hashes[at : at + BITS_CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(chunk, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) per row; the fingerprint is the 64 bits as a signed long."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text or b"", shingle_words) for text in batch.column(1).to_pylist()]
            bits = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "fingerprint"])

    return docs.selectExpr("doc_id", "cast(text as binary) text").mapInArrow(
        fingerprints, "doc_id long, fingerprint long"
    )


LANES = 16
LOW_LANE_BITS = np.uint64(0x5555555555555555)


def segment_counts(fingerprints: np.ndarray) -> np.ndarray:
    """The popcounts of the 32 two-bit segments of each fingerprint, two bits apiece.

    The Manhattan distance of two such vectors never exceeds the number of differing
    bits, so it can rule pairs out but loses none.
    """
    return (fingerprints & LOW_LANE_BITS) + ((fingerprints >> np.uint64(1)) & LOW_LANE_BITS)


def grid_cells(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, step): where each fingerprint is entered in the two grids.

    Each half of the segment vector has a grid of unit cells. A fingerprint is entered in
    its own cell (step 0) and in those one step up or down along one axis (step +axis or
    -axis, from 1). Two vectors at most two steps apart in a half meet in some cell of it.
    """
    counts = segment_counts(fingerprints)
    rows, cells, steps = [], [], []
    everyone = np.arange(len(fingerprints))
    for half in (0, 1):
        own = (counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        mark = np.uint64(half << 32)
        rows.append(everyone), cells.append(own | mark), steps.append(np.zeros(len(own), np.int32))
        for lane in range(LANES):
            unit = np.uint64(1 << (2 * lane))
            here = (own >> np.uint64(2 * lane)) & np.uint64(3)
            for may, moved, step in ((here < 2, own + unit, lane + 1), (here > 0, own - unit, -lane - 1)):
                at = np.flatnonzero(may)
                rows.append(at), cells.append(moved[at] | mark), steps.append(np.full(len(at), step, np.int32))
    return np.concatenate(rows), np.concatenate(cells).view(np.int64), np.concatenate(steps)


def near_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    A pair within four bits is within two in one half of the segment vector, so it shares
    a grid cell there. Of the cells it shares, one is singled out by the steps taken, which
    keeps each pair to one row a half; the exact bit distance decides.
    """
    if max_bits > 4:
        raise ValueError("the grid finds all pairs up to 4 differing bits only")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), BITS_CHUNK):
                part = values[at : at + BITS_CHUNK]
                rows, cells, steps = grid_cells(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells), pa.array(steps), pa.array(part[rows].view(np.int64))], ["cell", "step", "a"]
                )

    entered = fingerprints.mapInArrow(enter, "cell long, step int, a long")
    others = entered.select("cell", F.col("step").alias("step_b"), F.col("a").alias("b"))
    once = "(step = 0 or (step_b <> 0 and (abs(step) < abs(step_b) or step = -step_b)))"
    return (
        entered.join(others, "cell")
        .where(f"a < b and bit_count(a ^ b) <= {int(max_bits)} and {once}")
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Texts whose SimHash fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over such links. Equal fingerprints
    count as one, so groups of copies add no pairs. A null text counts as empty; texts
    without words share fingerprint zero. Repeated rows each keep a row. A null doc_id
    keeps its fingerprint and takes the group of the texts it links to, if any has an id.
    Other columns are ignored.
    """
    marked = fixed(with_fingerprint(docs, shingle_words))
    distinct = fixed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest doc_id.

    Of rows that share a doc_id one stays. Rows without a doc_id stay once for each text.
    """
    groups = fixed(near_duplicate_groups(docs, shingle_words, max_bits).where("doc_id is not null"))
    by_id = fixed(
        groups.groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
        .where("rows > 1 or not first")
    )
    once = docs.join(small(by_id.select("doc_id")), "doc_id", "left_anti").where("doc_id is not null")
    repeated = docs.join(small(by_id.where("first").select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    unnamed = docs.where("doc_id is null").dropDuplicates(["text"])
    return once.unionByName(repeated).unionByName(unnamed).select(*docs.columns)
