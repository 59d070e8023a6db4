"""Comparing versions of documents by invertible Bloom lookup sketches of their paragraphs."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake.llm.text import schema_with

HASHES = 3
FIRST_CELLS = 24
BATCH_BYTES = 1 << 21
# Words end a piece of a paragraph about one time in four, by their hash, so that an edit
# changes only the pieces it touches.
CUT_MASK = np.uint64(3)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\v\f\r")] = True


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values, one function per salt."""
    values = (values ^ np.uint64(salt * BASE & (1 << 64) - 1)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def paragraph_digests(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, digest) of each piece of each paragraph (line) of UTF-8 texts, by text.

    All ranges are hashed at once from running sums of bytes times powers of an odd base,
    modulo 2^64. A piece that a text repeats gets another digest each time, so a text's
    digests form a set.
    """
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts]) - 1
    space = SPACE[joined]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    room = 1 << len(joined).bit_length()  # few lengths, so that the powers are kept
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined + np.uint64(1)) * _powers(BASE, room)[: len(joined)], out=sums[1:])
    undo = _powers(INVERSE, room)
    hashed = lambda a, b: _mixed((sums[b] - sums[a]) * undo[a], 7)
    lines = np.cumsum(joined == 10)
    last_in_line = np.append(lines[starts[1:]] != lines[starts[:-1]], True)
    cuts = np.flatnonzero(last_in_line | (hashed(starts, ends) & CUT_MASK == 0))
    first = starts[np.concatenate([[0], cuts[:-1] + 1])]
    digests, of = hashed(first, ends[cuts]), np.searchsorted(ends_of_texts, first)
    order = np.lexsort((digests, of))
    digests, of = digests[order], of[order]
    new = np.append(True, (digests[1:] != digests[:-1]) | (of[1:] != of[:-1]))
    at = np.arange(len(digests))
    repeats = at - np.maximum.accumulate(np.where(new, at, 0))
    return of, np.where(repeats > 0, _mixed(digests + repeats.astype(np.uint64), 8), digests)


class Sketches(NamedTuple):
    """One lookup sketch per text, each with ``size`` cells. A cell holds how many digests
    lie in it, their XOR, and the XOR of their check hashes."""

    size: int
    counts: np.ndarray
    digests: np.ndarray
    checks: np.ndarray

    def minus(self, other: Sketches) -> Sketches:
        return Sketches(self.size, self.counts - other.counts, self.digests ^ other.digests, self.checks ^ other.checks)


def _cells(of: np.ndarray, digests: np.ndarray, size: int) -> np.ndarray:
    """The cells of each digest in its text's sketch, one in each third of it."""
    third = size // HASHES
    return np.stack([of * size + salt * third + (_mixed(digests, salt + 1) % np.uint64(third)).astype(np.int64) for salt in range(HASHES)])


def sketch(of: np.ndarray, digests: np.ndarray, n_texts: int, size: int) -> Sketches:
    """Lookup sketches of the digest sets of ``n_texts`` texts; ``size`` is a multiple of three."""
    made = Sketches(size, *(np.zeros(n_texts * size, kind) for kind in (np.int64, np.uint64, np.uint64)))
    if len(digests):
        cells, checks = _cells(of, digests, size), _mixed(digests, 99)
        made.counts[:] = np.bincount(cells.ravel(), minlength=n_texts * size)
        for row in cells:
            np.bitwise_xor.at(made.digests, row, digests)
            np.bitwise_xor.at(made.checks, row, checks)
    return made


def peel(difference: Sketches) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, digest, side, stuck): what differs between two texts' digest sets.

    A cell left with one digest (its check hash agrees) reveals it; taking it out of its
    other cells reveals more. Side is 1 for a digest of the first set only and -1 for one of
    the second. ``stuck`` lists texts whose sketch did not empty: it was too small.
    """
    size, (counts, digests, checks) = difference.size, (column.copy() for column in difference[1:])
    pure, place, touched = np.zeros(len(counts), bool), np.zeros(len(counts), np.int64), np.flatnonzero(counts)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for _ in range(len(counts) + 1):
        now = touched[(np.abs(counts[touched]) == 1) & (_mixed(digests[touched], 99) == checks[touched])]
        place[now] = np.arange(len(now))
        now = now[place[now] == np.arange(len(now))]  # each cell once
        if not len(now):
            break
        pure[now] = True
        cells = _cells(now // size, digests[now], size)
        first = np.where(pure[cells[0]], cells[0], np.where(pure[cells[1]], cells[1], cells[2]))
        pure[now] = False
        now, cells = now[first == now], cells[:, first == now]
        if not len(now):
            break
        values, sides = digests[now], counts[now]
        found.append((now // size, values, sides))
        marks = _mixed(values, 99)
        for row in cells:
            np.subtract.at(counts, row, sides)
            np.bitwise_xor.at(digests, row, values)
            np.bitwise_xor.at(checks, row, marks)
        touched = cells.ravel()
    stuck = np.flatnonzero(((counts != 0) | (digests != 0)).reshape(-1, size).any(axis=1)) if len(counts) else np.zeros(0, np.int64)
    return *(np.concatenate(column) for column in zip(*found, strict=True)), stuck


def _subset(sets: tuple[np.ndarray, np.ndarray], texts: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The digest sets of the listed texts, numbered anew."""
    number = np.full(n_texts, -1)
    number[texts] = np.arange(len(texts))
    keep = number[sets[0]] >= 0
    return number[sets[0][keep]], sets[1][keep]


def differences(
    first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray], n_texts: int
) -> np.ndarray:
    """(text, side) table of how many digests only one of two versions has, from sketches.

    Small sketches settle versions that are nearly the same. The others are tried again
    with sketches for as many digests as they have, doubled until all come apart.
    """
    apart = np.zeros((n_texts, 2), np.int64)
    held = np.bincount(first[0], minlength=n_texts) + np.bincount(second[0], minlength=n_texts)
    room = np.full(n_texts, FIRST_CELLS)
    todo = np.arange(n_texts)
    while len(todo):
        left = []
        for size in np.unique(room[todo]):
            texts = todo[room[todo] == size]
            a, b = (sketch(*_subset(side, texts, n_texts), len(texts), int(size)) for side in (first, second))
            of, _, sides, stuck = peel(a.minus(b))
            done = np.ones(len(texts), bool)
            done[stuck] = False
            for column, side in enumerate((1, -1)):
                apart[texts[done], column] = np.bincount(of[sides == side], minlength=len(texts))[done]
            left.append(texts[stuck])
        todo = np.concatenate(left)
        needed = FIRST_CELLS * 2 ** np.ceil(np.log2(np.maximum(held[todo] * 1.4 / FIRST_CELLS, 1)))
        room[todo] = np.maximum(2 * room[todo], needed).astype(np.int64)
    return apart


def _written(made: Sketches) -> list[str]:
    """Each sketch as base64 text: counts, digests and check hashes, little-endian."""
    parts = [made.counts.astype("<i4"), made.digests.astype("<u8"), made.checks.astype("<u4")]
    rows = np.concatenate([part.reshape(-1, made.size).view(np.uint8) for part in parts], axis=1)
    return [base64.b64encode(row.tobytes()).decode() for row in rows]


def compare_versions(docs: DataFrame, versions: dict[str, str]) -> DataFrame:
    """Compare each row's ``text`` with other versions of it held in further columns.

    ``versions`` maps a short name to the column of that version. The result has, instead
    of the texts, ``fingerprint``, and for each name ``fingerprint_NAME`` and ``near_NAME``:
    the share of paragraph pieces that both have among all that either has, from 0 to 1.

    A fingerprint is a lookup sketch of a fixed 24 cells, in base64; equal texts have equal
    ones. Subtracting two and peeling gives back the digests that differ; where that gets
    stuck, larger sketches are made. Null counts as empty; two texts without words are alike
    (1). Other columns stay.
    """
    texts = ["text", *versions.values()]
    rest = docs.drop(*texts, "fingerprint", *(f"{kind}_{name}" for name in versions for kind in ("fingerprint", "near")))
    own = rest.schema.fieldNames()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(np.diff(np.frombuffer(c.buffers()[1], np.int32, len(c) + 1 + c.offset)[c.offset :]).astype(np.int64) for c in batch.columns[len(own) :])
            groups = np.cumsum(sizes) // BATCH_BYTES
            for start, end in _runs(groups):
                part = batch.slice(start, end - start)
                sides = [paragraph_digests([t or b"" for t in column.to_pylist()]) for column in part.columns[len(own) :]]
                columns = [pa.array(_written(sketch(*sides[0], len(part), FIRST_CELLS)), pa.string())]
                held = [np.bincount(of, minlength=len(part)) for of, _ in sides]
                for side, n in zip(sides[1:], held[1:], strict=True):
                    apart, both = differences(sides[0], side, len(part)).sum(axis=1), held[0] + n
                    near = np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)
                    columns += [pa.array(_written(sketch(*side, len(part), FIRST_CELLS)), pa.string()), pa.array(near)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(own)], *columns], schema.fieldNames())

    added = {f"{kind}_{name}": of for name in versions for kind, of in (("fingerprint", "string"), ("near", "double"))}
    schema = schema_with(rest, fingerprint="string", **added)
    binary = [F.coalesce(F.col(t), F.lit("")).cast("binary").alias(f"version_{i}") for i, t in enumerate(texts)]
    return docs.select(*own, *binary).mapInArrow(compare, schema)


def _runs(groups: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal numbers."""
    edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
    return [(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a]
