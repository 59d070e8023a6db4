"""Aligning the tokens that two tokenizers make of the same text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.llm.vocabularies import Encoder, Vocabulary
from auctionlake.session import fixed, new_run_folder

LINKS_PER_BATCH = 200_000
PAIRS_PER_BROADCAST = 1_000_000
CHARS_AT_ONCE = 1 << 17
NO_IDS = np.array([], np.int32)


class Aligned(NamedTuple):
    """Tokens of both sides with the sign after each, as in ``a1,a2|b1;``, and linked id pairs.
    ``group_ends`` and ``link_ends`` are the bytes where groups and shared bytes of pairs end."""

    written: pa.StringArray
    group_ends: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray
    link_ends: np.ndarray

    @property
    def groups(self) -> list[str]:
        return "".join(self.written.to_pylist()).split(";")[:-1]


def align(a: Sequence[int], b: Sequence[int], sizes_a: Sequence[int], sizes_b: Sequence[int]) -> Aligned:
    """Align two id sequences over the same bytes, given each token's number of bytes.

    A table per side leads from the byte where a token ends to its place. The ends that both have
    cut the sequences into groups. Tokens are linked if they share a byte: the bytes between two
    ends that follow each other, of either side, belong to one token of each.
    """
    a, b, ends_a, ends_b = np.asarray(a, np.int32), np.asarray(b, np.int32), np.cumsum(sizes_a), np.cumsum(sizes_b)
    place_a, place_b = np.zeros((2, max([0, *ends_a[-1:], *ends_b[-1:]]) + 1), np.int32)
    place_a[ends_a], place_b[ends_b] = np.arange(1, len(a) + 1), np.arange(1, len(b) + 1)
    link_ends, group_ends = np.flatnonzero(place_a | place_b), np.flatnonzero((place_a > 0) & (place_b > 0))
    ending_a, ending_b = place_a[link_ends] > 0, place_b[link_ends] > 0
    links_a, links_b = a[np.cumsum(ending_a) - ending_a], b[np.cumsum(ending_b) - ending_b]
    # A token is written after all tokens of earlier groups, and those of b after their group's of a.
    last_a, last_b = place_b[ends_a] > 0, place_a[ends_b] > 0
    at_a = np.arange(len(a)) + np.append(0, place_b[group_ends])[np.cumsum(last_a) - last_a]
    at_b = np.arange(len(b)) + place_a[group_ends][np.cumsum(last_b) - last_b]
    ids, signs = np.empty((2, len(a) + len(b)), np.int32)
    ids[at_a], ids[at_b], signs[at_a], signs[at_b] = a, b, last_a, 2 * last_b
    written = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";"]).take(pa.array(signs)), "")
    return Aligned(written, group_ends, links_a, links_b, link_ends)


def _lists(ends: Sequence[int], values: pa.Array) -> pa.ListArray:
    """``values`` cut into lists that end at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


def _ends(lists: Iterable[Sequence]) -> np.ndarray:
    return np.cumsum([len(own) for own in lists], dtype=np.int64)


def align_tokens(docs: DataFrame, first: Vocabulary, second: Vocabulary) -> DataFrame:
    """How the tokens of two tokenizers match in each row of ``docs`` (doc_id, text).

    ``first`` is a byte-level vocabulary and gets each text with a space before it; ``second``
    is a sentencepiece model, which adds that space itself. Columns: doc_id, n_a and n_b (tokens
    of each), n_groups, groups (ids between ends that both share, as ``a1,a2|b1;a3|b2,b3``),
    links_a and links_b (ids of each pair of tokens that share a byte, in order).

    Texts that are null, empty or not kept byte by byte by both tokenizers have no tokens: zeros
    and empty values. Strings of special tokens are plain text. Repeated rows each give a row.
    Other columns are ignored. Long texts are aligned in stretches.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links_a", "links_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = Encoder(first, plain=True), Encoder(second)
        spelled = [pa.array(side.spelled(), pa.binary()) for side in sides]
        sizes = [pc.binary_length(words).to_numpy() for words in spelled]
        cutter = sides[0] if sides[1].cuts else None

        def aligned(parts: list[str]) -> Iterator[tuple]:
            """The values of each part, all aligned in one go."""
            found = [[np.array(own, np.int32) for own in side.ids(parts)] for side in sides]
            own_bytes, kept = pa.array([part.encode() for part in parts], pa.binary()), True
            for ids, words in zip(found, spelled, strict=True):
                made = pc.binary_join(_lists(_ends(ids), words.take(pa.array(np.concatenate(ids)))), b"")
                kept = pc.and_(pc.equal(made, own_bytes), kept)
            found = [[own if keep else NO_IDS for own, keep in zip(ids, kept.to_pylist(), strict=True)] for ids in found]
            a, b = map(np.concatenate, found)
            whole = align(a, b, sizes[0][a], sizes[1][b])
            n_a, n_b = (_ends(ids) for ids in found)
            ends = np.cumsum(np.where(kept, pc.binary_length(own_bytes), 0))
            groups = pc.utf8_rtrim(pc.binary_join(_lists(n_a + n_b, whole.written), ""), ";").to_pylist()
            group_ends, link_ends = (np.searchsorted(own, ends, "right") for own in (whole.group_ends, whole.link_ends))
            counts = (np.diff(own, prepend=0).tolist() for own in (n_a, n_b, group_ends))
            return zip(*counts, groups, *(np.split(links, link_ends[:-1]) for links in (whole.links_a, whole.links_b)), kept.to_pylist(), strict=True)

        def documents(texts: Iterable[str | None]) -> Iterator[tuple]:
            """The place of each text with the values of its stretches; short texts are put together."""
            places, parts, chars = [], [], 0
            for place, text in enumerate(texts):
                for part in (cutter.stretches(" " + text) if cutter else [" " + text]) if text else [""]:
                    places.append(place)
                    parts.append(part)
                    chars += len(part)
                    if chars > CHARS_AT_ONCE:
                        yield from zip(places, aligned(parts), strict=True)
                        places, parts, chars = [], [], 0
            if parts:
                yield from zip(places, aligned(parts), strict=True)

        def document(parts: list[tuple]) -> tuple:
            n_a, n_b, n_groups, groups, links_a, links_b, kept = zip(*parts, strict=True)
            if not all(kept):
                return 0, 0, 0, "", NO_IDS, NO_IDS
            return sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), np.concatenate(links_a), np.concatenate(links_b)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            *columns, links_a, links_b = zip(*rows, strict=True)
            plain = [pa.array(c, pa.string() if name == "groups" else pa.int64()) for c, name in zip(columns, names, strict=False)]
            return pa.RecordBatch.from_arrays([*plain, *(_lists(_ends(links), pa.array(np.concatenate(links))) for links in (links_a, links_b))], names)

        for batch in batches:
            rows, links = [], 0
            for place, parts in groupby(documents(text.as_py() for text in batch.column(1)), itemgetter(0)):
                rows.append((batch.column(0)[place].as_py(), *document([part for _, part in parts])))
                links += len(rows[-1][-1])
                if links > LINKS_PER_BATCH:
                    yield batch_of(rows)
                    rows, links = [], 0
            if rows:
                yield batch_of(rows)

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, links_a array<int>, links_b array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` rows with n_links, count_sum and n_best in place of their links.

    The count of an id pair is how many links of all rows hold it. ``count_sum`` adds up the
    counts of a row's links; ``n_best`` is how many of them have the highest count of any pair
    with the same second id, ties included. Rows without links have zeros.

    Links are written once and read back. The table of pairs is limited by the two vocabularies,
    not by the texts, but may still be large: it is broadcast in parts of about a million pairs,
    so links are never shuffled one by one.
    """
    spark = aligned.sparkSession
    path = f"{new_run_folder(spark, 'token-links')}/rows"
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    links = rows.select("row", "links_b", F.posexplode("links_a").alias("at", "a")).select("row", "a", F.get("links_b", F.col("at")).alias("b"))
    pairs = links.groupBy("a", "b").count()
    pairs = fixed(pairs.withColumn("best", F.max("count").over(Window.partitionBy("b"))))
    parts = pairs.count() // PAIRS_PER_BROADCAST + 1
    sums = None
    for part in range(parts):
        known = F.broadcast(pairs.where(F.pmod(F.hash("a", "b"), F.lit(parts)) == part))
        found = fixed(links.join(known, ["a", "b"]).groupBy("row").agg(
            F.sum("count").alias("count_sum"), F.count_if(F.col("count") == F.col("best")).alias("n_best")
        ))
        sums = found if sums is None else sums.unionByName(found)
    sums = sums.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    own = [c for c in aligned.columns if c not in ("links_a", "links_b")]
    zero = F.lit(0).cast("long")
    return rows.select("row", *own, F.size("links_a").cast("long").alias("n_links")).join(sums, "row", "left").select(
        *own, "n_links", F.coalesce("count_sum", zero).alias("count_sum"), F.coalesce("n_best", zero).alias("n_best")
    )
