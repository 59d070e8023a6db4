import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from auctionlake.llm.alignment import align, align_tokens, with_link_counts
from auctionlake.llm.vocabularies import Vocabulary, byte_letters


def test_groups_and_links_of_hand_made_tokens():
    # abc|de|f over ab|c|def: ends 3 and 6 are shared.
    found = align([1, 2, 3], [7, 8, 9], [3, 2, 1], [2, 1, 3])
    assert found.groups == ["1|7,8", "2,3|9"]
    assert list(zip(found.links_a, found.links_b)) == [(1, 7), (1, 8), (2, 9), (3, 9)]
    # ab|cd|ef over a|bc|de|f: only the last end is shared.
    found = align([1, 2, 3], [4, 5, 6, 7], [2, 2, 2], [1, 2, 2, 1])
    assert found.groups == ["1,2,3|4,5,6,7"]
    assert list(zip(found.links_a, found.links_b)) == [(1, 4), (1, 5), (2, 5), (2, 6), (3, 6), (3, 7)]


def test_texts_that_follow_each_other_are_aligned_in_one_call():
    # ab|c over abc, then d|ef over de|f.
    found = align([1, 2, 3, 4], [5, 6, 7], [2, 1, 1, 2], [3, 2, 1])
    assert found.group_ends.tolist() == [3, 6]
    assert found.link_ends.tolist() == [2, 3, 4, 5, 6]
    assert found.written.to_pylist() == ["1,", "2|", "5;", "3,", "4|", "6,", "7;"]


def all_pairs(text, first, second):
    """Groups and links from the byte range of every token."""
    if not text:
        return "", []
    letters = byte_letters()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
    if b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return "", []
    spans = []
    for words in (bytes_a, bytes_b):
        at, side = 0, []
        for word in words:
            side.append((at, at + len(word)))
            at += len(word)
        spans.append(side)
    shared = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
    groups = []
    for low, high in zip([0, *shared], shared):
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, side) if low <= s and e <= high) for ids, side in zip((a, b), spans)))
    links = [(i, k) for i, (s, e) in zip(a, spans[0]) for k, (t, f) in zip(b, spans[1]) if s < f and t < e]
    return ";".join(groups), links


def test_alignment_equals_overlap_of_all_tokens(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    texts = [
        None, "", " ", "plain words in a row", "Ünïcödé 漢字 🙂 and  two spaces", "a ▁ mark", "tab\tand\r\nlines", "<|endoftext|> <s> </s> <0x41>",
        "indistinguishable " * 30, "no break", "é combining", "1234567890.5%", "plain words in a row",
    ]
    rows = list(enumerate(texts)) + [(None, "no id"), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("a", F.lit("clashing name"))
    vocabularies_ = [Vocabulary.read(path) for path in paths]
    want = [(i, *all_pairs(t, first, second)) for i, t in rows]
    pairs = Counter(link for _, _, links in want for link in links)
    best = {b: max(n for (_, other), n in pairs.items() if other == b) for _, b in pairs}
    key = lambda row: tuple((v is None, v or 0) if not isinstance(v, str) else v for v in row)
    expected = sorted([
        (i, groups, len(links), sum(pairs[x] for x in links), sum(pairs[x] == best[x[1]] for x in links)) for i, groups, links in want
    ], key=key)
    aligned = align_tokens(docs, *vocabularies_)
    got = with_link_counts(aligned).select("doc_id", "groups", "n_links", "count_sum", "n_best").collect()
    assert sorted(map(tuple, got), key=key) == expected
    for r in aligned.collect():
        sides = [g.split("|") for g in r.groups.split(";")] if r.groups else []
        assert (r.n_groups, r.n_a, r.n_b) == (len(sides), *(sum(s[n].count(",") + 1 for s in sides) for n in (0, 1)))
    assert with_link_counts(align_tokens(docs.limit(0), *vocabularies_)).count() == 0
