"""Document quality by boosted trees over statistics of the whole text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake.llm.boosting import Trees, fit_trees
from auctionlake.llm.text import schema_with

LINES = re.compile(rb"[^\n]+")
# Kinds of bytes: lower case, upper case, digit, space, line end, sentence mark, bracket
# or quote, other ASCII, first byte of a longer character, following byte of one.
KINDS = np.full(256, 7)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" \t", b"\r\n", b".,;:?!", b"()[]{}<>\"'")):
    KINDS[list(_bytes)] = _kind
KINDS[0xC0:] = 8
KINDS[0x80:0xC0] = 9


def statistics(text: bytes) -> list[float]:
    """Shape, make-up and repetition of a UTF-8 text; all zero for an empty one."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = np.bincount(KINDS, counts, 10) / max(1, len(text))
    words, lines = text.split(), LINES.findall(text)
    folded = set(map(bytes.lower, words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    n, n_lines = max(1, len(words)), max(1, len(lines))
    chances = counts[counts > 0] / max(1, len(text))
    ends = sum(map(len, set(words) - folded)) / max(1, len(text))
    return [
        float(len(text)), float(len(words)), float(len(lines)), *share.tolist(),
        float(lengths.mean()), float(lengths.std()), float(lengths.max()),
        len(folded) / n, len(folded) / n**0.7, len(set(lines)) / n_lines, len(text) / n_lines,
        float(counts[list(b"#$%&*|")].sum()) / n, float(counts[33]) / n, float(counts[list(b".?!")].sum()) / n,
        float(-(chances * np.log2(chances)).sum()), float(counts.max()) / max(1, len(text)), ends,
        float(np.mean(lengths == 1)), float(counts[list(b"=/\\_@")].sum()) / n,
    ]


N_STATISTICS = len(statistics(b""))


def _table(texts: list[bytes | None]) -> np.ndarray:
    return np.array([statistics(text or b"") for text in texts], float).reshape(-1, N_STATISTICS)


def fit_quality(labelled: DataFrame, max_rows: int = 20_000, **shape: float) -> Trees:
    """Trees fitted on ``labelled`` (text, label 0 or 1); rows with a null label are left out.

    At most about ``max_rows`` rows, a random sample fixed by their text, are used. Their
    statistics are taken where the rows are; only those numbers reach the fitting process.
    """
    labelled = labelled.where("label in (0, 1)").select(F.expr("cast(text as binary)").alias("text"), F.col("label").cast("double"))
    n = labelled.count()
    keep = int(min(1.0, max_rows / max(1, n)) * (1 << 30))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < keep)

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_table(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["row", "label"])

    got = sample.mapInArrow(numbers, "row array<double>, label double").toArrow()
    rows = np.array(got.column("row").to_pylist(), float).reshape(-1, N_STATISTICS)
    labels = got.column("label").to_numpy()
    order = np.lexsort((labels, *rows.T))  # the same trees however the rows were split
    return fit_trees(rows[order], labels[order], **shape)


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that its whole ``text`` is of label 1.

    A null text scores as an empty one. A column named ``score`` is replaced; others stay.
    """
    docs = docs.drop("score")
    fields = docs.schema.fieldNames()
    at = fields.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees.scores(_table(texts)))], [*fields, "score"])

    return docs.mapInArrow(score, schema_with(docs, score="double"))
