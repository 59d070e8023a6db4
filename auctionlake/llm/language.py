"""Language identification by prediction by partial matching (PPM) over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake.llm.text import schema_with

ORDER = 3  # bytes of context before a predicted byte
PIECE = 1 << 19
SLOT_BITS = 22
# ASCII other than lower-case letters reads as a space; texts are lower-cased before.
TO_LETTERS = bytes(b if b >= 0x80 or 97 <= b <= 122 else 32 for b in range(256))


def _grams(letters: bytes) -> np.ndarray:
    """Each byte with its ORDER predecessors as one number, the byte lowest."""
    at = np.frombuffer(letters, np.uint8).astype(np.uint32)
    grams = at[ORDER:].copy()
    for back in range(1, ORDER + 1):
        grams |= at[ORDER - back : len(at) - back] << np.uint32(8 * back)
    return grams


class ContextTrees:
    """Frozen byte context trees of several languages, with exact code lengths in bits.

    A byte seen after the longest context costs -log2 of its share there, with one count
    per distinct byte set aside for escapes; an unseen one costs the escape and then its
    price after the next shorter context, down to an even chance for all 256 bytes.
    """

    def __init__(self, languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> None:
        self.languages = languages
        self.levels = []
        for length in range(ORDER + 1):  # bytes of context
            suffixes = grams & np.uint32((1 << (8 * (length + 1))) - 1)
            known, at = np.unique(suffixes, return_inverse=True)
            seen = np.zeros((len(known), len(languages)))
            np.add.at(seen, (at, language), counts)
            contexts, of = np.unique(known >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            room = np.maximum(total + kinds, 1)
            escape = np.where(kinds > 0, np.log2(room / np.maximum(kinds, 1)), 0.0)
            shorter = self._bits(known, length - 1)
            bits = np.where(seen > 0, np.log2(room[of] / np.maximum(seen, 1)), escape[of] + shorter)
            self.levels.append((known, bits, contexts, escape))

    def _bits(self, grams: np.ndarray, length: int) -> np.ndarray:
        """Code length of each gram's last byte given ``length`` bytes of context, by language."""
        if length < 0:
            return np.full((len(grams), len(self.languages)), 8.0)
        known, bits, contexts, escape = self.levels[length]
        grams = grams & np.uint32((1 << (8 * (length + 1))) - 1)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        result, rest = bits[at], np.flatnonzero(known[at] != grams)
        if len(rest):
            context = grams[rest] >> np.uint32(8)
            of = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            paid = np.where((contexts[of] == context)[:, None], escape[of], 0.0)
            result[rest] = paid + self._bits(grams[rest], length - 1)
        return result

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "levels": self.levels}

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A direct table from hashed grams to rows of the longest level."""
        known, bits, _, _ = self.levels[-1]
        slots = np.zeros(1 << SLOT_BITS, np.int32)
        slots[self._slot(known)] = np.arange(len(known))
        return slots, known, bits.astype(np.float32)

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint32(2654435769)) >> np.uint32(32 - SLOT_BITS)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text (rows: texts)."""
        total = np.zeros((len(texts), len(self.languages)))
        pieces: list[tuple[int, bytes]] = []
        held = 0
        for row, text in enumerate(texts):
            padded = b" " * ORDER + text.translate(TO_LETTERS)
            for at in range(0, len(text), PIECE):
                pieces.append((row, padded[at : at + PIECE + ORDER]))
                held += len(pieces[-1][1])
                if held >= PIECE:
                    self._add(total, pieces)
                    pieces, held = [], 0
        if pieces:
            self._add(total, pieces)
        return total

    def _add(self, total: np.ndarray, pieces: list[tuple[int, bytes]]) -> None:
        slots, known, table = self._slots
        grams = _grams(b"".join(piece for _, piece in pieces))
        at = slots[self._slot(grams)]
        bits = table[at]
        missed = np.flatnonzero(known[at] != grams)
        if len(missed):
            kinds, of = np.unique(grams[missed], return_inverse=True)
            bits[missed] = self._bits(kinds, ORDER)[of]
        starts = np.cumsum([0, *(len(piece) for _, piece in pieces)])
        edges = np.stack([starts[:-1], starts[1:] - ORDER], axis=1).ravel()  # leaves out grams across pieces
        sums = np.add.reduceat(bits, np.minimum(edges, len(bits) - 1), axis=0, dtype=np.float64)[::2]
        if edges[-1] == len(bits):  # the last piece ends with the grams: reduceat was given one less
            sums[-1] = bits[edges[-2] :].sum(axis=0, dtype=np.float64)
        np.add.at(total, [row for row, _ in pieces], sums)


def fit_languages(labelled: DataFrame, docs_per_language: int = 2000) -> ContextTrees:
    """Context trees from ``labelled`` (text, lang); rows with a null in either are left out.

    About ``docs_per_language`` documents of each language, a random sample fixed by their
    text, are counted where they lie; only the sums by language and byte sequence reach
    the fitting process, so their number is bounded by the sample.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], np.zeros(0, int), np.zeros(0, np.uint32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = np.array(batch.column(1).to_pylist())
            texts = batch.column(0).to_pylist()
            for lang in np.unique(of):
                mine = [_grams(b" " * ORDER + texts[i].translate(TO_LETTERS)) for i in np.flatnonzero(of == lang)]
                grams, n = np.unique(np.concatenate(mine), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(lang)] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"],
                )

    counted = sample.select(F.expr("cast(lower(text) as binary)").alias("text"), "lang").mapInArrow(
        count, "lang string, gram long, n long"
    )
    got = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    language = np.searchsorted(languages, got.column("lang").to_pylist()) if len(got) else np.zeros(0, int)
    return ContextTrees(
        languages, language, got.column("gram").to_numpy().astype(np.uint32), got.column("n").to_numpy().astype(float)
    )


def predict_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with ``lang_pred``, the language whose tree codes the whole text in the
    fewest bits, and ``score``, its share of the chances that those code lengths imply.

    A text that is null or has no letter is ``und`` with score 0, as is every text if no
    language was learned. Ties go to the first name. Columns with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    own = docs.schema.fieldNames()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(own)).to_pylist()
            names, scores = ["und"] * len(texts), np.zeros(len(texts))
            rows = [i for i, text in enumerate(texts) if text is not None] if trees.languages else []
            if rows:
                bits = trees.code_lengths([texts[i] for i in rows])
                best = bits.argmin(axis=1)
                chance = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
                for i, b, c in zip(rows, best, chance, strict=True):
                    names[i], scores[i] = trees.languages[b], c
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(own)], pa.array(names), pa.array(scores)], [*own, "lang_pred", "score"]
            )

    letters = F.when(F.col("text").rlike(r"\p{L}"), F.expr("cast(lower(text) as binary)"))
    return docs.select("*", letters.alias("lower_text")).mapInArrow(
        predict, schema_with(docs, lang_pred="string", score="double")
    )
