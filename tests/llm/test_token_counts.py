import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from auctionlake.llm import vocabularies
from auctionlake.llm.token_counts import count_tokens
from auctionlake.llm.vocabularies import Encoder, Memory, Vocabulary
from auctionlake.plans.lake import Lake

WORDS = ["The", "cat's", "naïve", "漢字", "é", "12345", "<|endoftext|>", "<|ENDOFTEXT|>", "...!?", "İ", "🙂", " ", "x" * 90]


@pytest.fixture
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(WORDS) + rng.choice([" ", "  ", "\n", "\t \r\n", ""]) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_counts_equal_the_library_and_are_encoded_once(spark, folder, tmp_path):
    path = os.path.join(folder, "word_bpe_49k.json")
    vocabulary, plain = Vocabulary.read(path), Tokenizer.from_file(path)
    rows = [*enumerate(texts(1, 80)), (900, None), (901, ""), (None, " \n"), (902, "same  text"), (903, "same\ntext")]
    rows += [(904 + i, "a copy of many") for i in range(300)] + [(902, "same  text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clashing name"))
    cache = Lake(spark, str(tmp_path / "cache"))
    want = sorted((i is None, i or 0, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False))) for i, t in rows)
    got = lambda: sorted((r[0] is None, r[0] or 0, r[1], r[2]) for r in count_tokens(docs, vocabulary, cache).collect())
    assert got() == want
    table = f"token_counts_{vocabulary.digest[:32]}"
    held = cache.read(table).count()
    assert held < 90
    assert got() == want and cache.read(table).count() == held
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(1, "a new text")], "doc_id long, text string"))
    assert count_tokens(more, vocabulary, cache).count() == len(rows) + 1
    assert cache.read(table).count() == held + 1
    assert count_tokens(docs.limit(0), vocabulary, Lake(spark, str(tmp_path / "empty"))).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_words_have_the_tokens_of_the_whole_text(folder, name, monkeypatch):
    path = os.path.join(folder, name)
    if name.endswith(".model"):
        whole = SentencePieceProcessor(model_file=path).encode
    else:
        tokenizer = Tokenizer.from_file(path)
        whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(vocabularies, "STRETCH_CHARS", 50)
    encoder = Encoder(Vocabulary.read(path))
    for text in [*texts(2, 200), "", " ", " a", "a ", " a  b \u0301c  ", "a \x01 b\x01c d", "plain words only " * 40]:
        assert [i for words in encoder.words(text) for ids in encoder.ids(words) for i in ids] == whole(text), text
    assert len(list(encoder.words("plain words only " * 40))) > 10


def test_memory_is_bounded():
    asked = []
    memory = Memory(lambda words: asked.extend(words) or map(len, words), most=3)
    assert memory.look_up(["a", "bb", "a", "c" * 200]) == [1, 2, 1, 200]
    assert memory.look_up(["bb", "c" * 200, "d"]) == [2, 200, 1]
    assert asked == ["a", "bb", "c" * 200, "c" * 200, "d"] and len(memory.known) == 3
    assert memory.look_up(["e"]) == [1] and not memory.known


def test_faster_library_gives_the_same_ids(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), Encoder(Vocabulary.read(path), plain=True)
    tokenizer.encode_special_tokens = True
    assert encoder.ranked
    for text in [*texts(3, 200), "a" + " " * 100_000 + "\nb", "".join(map(chr, range(0x250)))]:
        assert [i for words in encoder.words(text) for ids in encoder.ids(words) for i in ids] == tokenizer.encode(text, add_special_tokens=False).ids
