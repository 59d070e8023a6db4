"""Ranked word search with the best position algorithm over impact-ordered lists."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.session import fixed, new_run_folder

# Letters and digits of ASCII and all other characters make terms; the rest separates them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
STRETCH_BYTES = 1 << 22
BLOCK_BYTES = 8_000_000
SHARD_POSTINGS = 2_000_000
FIRST_DEPTH = 64
LOOKUPS_AT_ONCE = 2_000_000


def count_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text; only A to Z are lower-cased."""
    counts: Counter[bytes] = Counter()
    start = 0
    while start < len(text):
        end = min(start + STRETCH_BYTES, len(text))
        while end < len(text) and TERM_BYTES[text[end]] != 32:
            end += 1
        counts.update(text[start:end].translate(TERM_BYTES).lower().split())
        start = end
    return counts


def postings(docs: DataFrame, numbers: Mapping[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts): the length of each text in terms, and how often it has
    those that ``numbers`` gives a number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch.column(1):
                found = count_terms(text.as_py() or b"")
                lengths.append(found.total())
                for term in found.keys() & numbers.keys():
                    terms.append(numbers[term])
                    counts.append(found[term])
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, kind)) for values, kind in ((terms, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.selectExpr("doc_id", "cast(text as binary) text").mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, counts array<long>"
    )


class ImpactLists:
    """For each term, the documents of one shard that hold it, greatest impact first.

    ``terms``, ``docs`` and ``impacts`` give one posting each; no document repeats a term.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int) -> None:
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        # Direct access: the place in its list of any (term, document).
        self.n_docs = n_docs
        keys = terms[order].astype(np.int64) * n_docs + self.docs
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[by_key], by_key
        self.seen = np.zeros(len(docs), bool)
        self.scored = np.zeros(n_docs, bool)

    def look_up(self, terms: np.ndarray, repeats: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores of ``docs`` over all ``terms``, and the places looked at."""
        wanted = terms[:, None] * self.n_docs + docs
        at = np.minimum(np.searchsorted(self.keys, wanted.ravel()), len(self.keys) - 1).reshape(wanted.shape)
        held = self.keys[at] == wanted
        places = self.places[at]
        return (np.where(held, self.impacts[places], 0) * repeats[:, None]).sum(axis=0), places[held]

    def top(
        self, terms: np.ndarray, repeats: np.ndarray, ids: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the ``k`` best documents, among ``best`` of earlier shards and this one.

        All lists are read from their tops down in step. Each document met is scored at once by
        looking it up in the other lists, which marks its places there as seen too. A list's best
        position is the last one before the first unseen place: no unseen document has a greater
        impact there. Reading stops when the impacts at the best positions add up to strictly less
        than the k-th score, so that no document of an equal score is missed.
        """
        first, ends = self.starts[terms], self.starts[terms + 1]
        position = first.copy()
        marked, met = [], []
        depth, step = 0, FIRST_DEPTH
        while (position < ends).any():
            places = [np.arange(a + depth, min(a + depth + step, b)) for a, b in zip(first, ends, strict=True) if a + depth < b]
            docs = np.unique(self.docs[np.concatenate(places)])
            docs = docs[~self.scored[docs]]
            self.scored[docs] = True
            met.append(docs)
            for part in np.array_split(docs, len(docs) * len(terms) // LOOKUPS_AT_ONCE + 1):
                scores, places = self.look_up(terms, repeats, part)
                self.seen[places] = True
                marked.append(places)
                good = scores > 0
                scores, found = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], ids[part][good]])
                order = np.lexsort((found, -scores))[:k]
                best = scores[order], found[order]
            for i, end in enumerate(ends):
                unseen = ~self.seen[position[i] : end]
                position[i] = position[i] + unseen.argmax() if unseen.any() else end
            open_lists = position < ends
            limit = (self.impacts[position[open_lists] - 1] * repeats[open_lists]).sum()
            if len(best[0]) == k and best[0][-1] > limit:
                break
            depth, step = depth + step, step * 2
        for places in marked:
            self.seen[places] = False
        for docs in met:
            self.scored[docs] = False
        return best


def _best_of_shards(found: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(query, doc_id, score): the best ``k`` documents of each task for each query."""

    def shard(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ImpactLists]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, lengths = (table.column(name).to_numpy() for name in ("doc_id", "n_terms"))
        lists = table.column("terms").combine_chunks()
        held = np.diff(lists.offsets.to_numpy())
        docs = np.repeat(np.arange(len(ids)), held)
        terms = lists.flatten().to_numpy()
        counts = table.column("counts").combine_chunks().flatten().to_numpy()
        # BM25 in whole numbers: the share of a text's length in the mean, then the term's impact.
        norm = (100 - 75) + (75 * lengths * n_docs) // n_terms
        impacts = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * norm[docs]))
        return ids, ImpactLists(terms, docs, impacts, len(weights), len(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)

        def search(waiting: list[pa.RecordBatch]) -> None:
            ids, lists = shard(waiting)
            for i, (_, terms, repeats) in enumerate(queries):
                best[i] = lists.top(terms, repeats, ids, k, best[i])

        waiting, size = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                size += len(batch.column(2).flatten())
            if size > SHARD_POSTINGS:
                search(waiting)
                waiting, size = [], 0
        if waiting:
            search(waiting)
        number = np.repeat([query[0] for query in queries], [len(scores) for scores, _ in best]).astype(np.int64)
        columns = [number, np.concatenate([ids for _, ids in best]), np.concatenate([scores for scores, _ in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return found.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "query long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each text of ``items`` (item_id,
    text), by BM25 in whole numbers: item_id, rank from 1, doc_id, score.

    Terms are runs of ASCII letters and digits and all non-ASCII characters, with A to Z in lower
    case. With N documents that have terms, L terms in them all, and n terms in a document, its
    norm m is 25 + 75 n N div L. A term that df documents hold weighs
    floor(1000 ln((2 N + 2) / (2 df + 1))), and adds that times 10^9 tf div (1000 tf + 8 m) for
    each time the item has it. Equal scores rank by doc_id.

    Documents are searched in shards: each task keeps its own impact lists and its best ``k``, so
    no list of a frequent term is ever in one place. The items are the query set: they go to all
    tasks, in blocks of about 8 MB of text, and documents are read once for each block.

    Null and empty texts have no terms. Items without a match give no rows. Repeated rows of
    ``items`` count as one; rows of one item_id with different texts are ranked each on its own.
    Repeated rows of ``docs`` are documents of their own. Those without a doc_id count in N, L and
    df but are not returned. Other columns are ignored.
    """
    spark = docs.sparkSession
    queries = fixed(items.select("item_id", F.expr("cast(text as binary)").alias("text")).where("text is not null").distinct())
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        texts = [count_terms(bytes(row["text"])) for row in part]
        numbers = {term: i for i, term in enumerate(sorted(set().union(*texts)))}
        if not numbers:
            continue
        path = f"{new_run_folder(spark, 'postings')}/rows"
        postings(docs, numbers).write.option("compression", "zstd").parquet(path)
        found = spark.read.parquet(path)
        n_docs, n_terms = found.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        if not n_terms:
            continue
        holding = np.zeros(len(numbers), np.int64)
        for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        asked = [
            (i, np.array([numbers[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64))
            for i, terms in enumerate(texts) if terms
        ]
        best = _best_of_shards(found, asked, weights, n_docs, n_terms, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(part)], "query long, item_id long")
        top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.unionByName(top.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return ranked
