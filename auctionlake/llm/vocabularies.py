"""Public tokenizers, read from their vocabulary files and shipped to tasks."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from importlib.metadata import version
from itertools import takewhile
from typing import NamedTuple

import tiktoken

WORD_START = re.compile(r"(?<=\S)(?= \S)")
PROBE = "ab Cd 12 (é, 'd 漢字 ... \u0301x 🙂 's"
STRETCH_CHARS = 1 << 20
# How byte-level vocabularies split texts; tiktoken can't apply it to very long white space.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{1000}")
MARK = "\x01"
REMEMBERED_WORDS = 100_000
REMEMBERED_CHARS = 100
SPACE_MARK = "▁"


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: visible Latin-1 characters for
    themselves, code points from 256 on for the others in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary(NamedTuple):
    """A tokenizer's file: ``tokenizers`` reads ``.json``, ``sentencepiece`` reads ``.model``."""

    library: str
    data: bytes

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as file:
            return cls("sentencepiece" if path.endswith(".model") else "tokenizers", file.read())

    @property
    def digest(self) -> str:
        """Names this file under this version of its library: token counts may change with either."""
        return hashlib.sha256(f"{self.library} {version(self.library)} ".encode() + self.data).hexdigest()

    @property
    def folds_spaces(self) -> bool:
        """Whether the tokenizer itself begins by making each run of white space one space."""
        normalizer = getattr(_tokenizer(self), "normalizer", None)
        return normalizer is not None and normalizer.normalize_str("A\t\n \r\f b") in ("A b", "a b")


@lru_cache(maxsize=4)
def _tokenizer(vocabulary: Vocabulary):
    if vocabulary.library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=vocabulary.data)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each Spark task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary.data)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class Memory:
    """What ``find`` gives for words, found once for words that come again.

    Long words are not kept, and all are forgotten when there are too many.
    """

    def __init__(self, find: Callable[[list[str]], Iterable], most: int = REMEMBERED_WORDS) -> None:
        self.find, self.most = find, most
        self.known: dict[str, object] = {}

    def look_up(self, words: list[str]) -> list:
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        self.known.update(zip(new, self.find(new)))
        found = [self.known[word] for word in words]
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del self.known[word]
        if len(self.known) > self.most:
            self.known.clear()
        return found


class Encoder:
    """Token ids of texts, without begin, end or added special tokens.

    Strings of special tokens inside a text count as those tokens where the library does so by
    default, or as plain text if ``plain``. Texts are encoded word by word, which takes bounded
    memory and lets callers remember frequent words. They are cut before a single space, and only
    if no token of the vocabulary goes across such a place, so the ids are those of the whole text.
    """

    def __init__(self, vocabulary: Vocabulary, plain: bool = False) -> None:
        self.tokenizer = _tokenizer(vocabulary)
        self.pieces = vocabulary.library == "sentencepiece"
        if self.pieces:
            names = map(self.tokenizer.id_to_piece, range(self.tokenizer.get_piece_size()))
            self.cuts = not any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names)
        else:
            self.tokenizer.encode_special_tokens = plain
            self.cuts = self._splits_at_spaces()
            self.drops_spaces = self.cuts and [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("a b")] == ["a", "b"]
            self.ranked = self._by_rank(vocabulary.data) if plain else None

    def _splits_at_spaces(self) -> bool:
        splitter, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        if splitter is None or any(" " in token.content for token in added):
            return False
        parts = lambda text: [part for part, _ in splitter.pre_tokenize_str(text)]
        return parts(PROBE) == [part for word in WORD_START.split(PROBE) for part in parts(word)]

    def stretches(self, text: str) -> Iterator[str]:
        """The text in parts of about ``STRETCH_CHARS`` characters, each encoded on its own. All
        but the first begin with a space. Sentencepiece puts a space before a text by itself, so
        for it the first has one too."""
        text = " " + text if self.pieces else text
        start = 0
        while self.cuts and len(text) - start > STRETCH_CHARS:
            cut = WORD_START.search(text, start + STRETCH_CHARS)
            if cut is None:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of each stretch, with the space before them."""
        for stretch in self.stretches(text):
            yield WORD_START.split(stretch) if self.cuts else [stretch]

    def ids(self, words: list[str]) -> list[list[int]]:
        """The ids of each word or stretch."""
        if self.pieces:
            return self.tokenizer.encode([word[1:] for word in words], num_threads=1)
        if self.ranked:
            return [self._encode([word])[0] if LONG_SPACE.search(word) else self.ranked.encode_ordinary(word) for word in words]
        if not self.drops_spaces:
            return self._encode(words)
        # One long text costs the library less than many words: a mark between them parts their ids.
        marked = [word for word in words if MARK in word]
        joined = iter(self._encode([f" {MARK} ".join([word for word in words if MARK not in word])])[0])
        apart, [[end]] = iter(self._encode(marked)), self._encode([MARK])
        return [next(apart) if MARK in word else list(takewhile(end.__ne__, joined)) for word in words]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _by_rank(self, data: bytes):
        """The same vocabulary for tiktoken, which is several times faster, if it is byte-level with
        the usual splitting and its ids are in the order of its merges; else None."""
        rules = json.loads(data)
        model, splitter = rules["model"], rules["pre_tokenizer"] or {}
        usual = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        special = any(model.get(name) for name in ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges", "dropout"))
        if not usual or special or rules["normalizer"] or model["type"] != "BPE":
            return None
        merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        ranks = {word: i for i, word in enumerate(self.spelled())}
        if merged != sorted(merged) or len(ranks) != len(merged) + 256:
            return None
        return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    def spelled(self) -> list[bytes]:
        """The bytes that each id stands for, in byte-level and sentencepiece vocabularies."""
        if self.pieces:
            size = self.tokenizer.get_piece_size()
            return [
                bytes([int(name[3:5], 16)]) if self.tokenizer.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                for i, name in enumerate(map(self.tokenizer.id_to_piece, range(size)))
            ]
        letters, vocabulary = byte_letters(), self.tokenizer.get_vocab(with_added_tokens=False)
        words = [b""] * (max(vocabulary.values()) + 1)
        for name, i in vocabulary.items():
            words[i] = bytes(letters[letter] for letter in name) if all(map(letters.__contains__, name)) else name.encode()
        return words
