"""Finding and redacting personal data: pattern matches plus candidates judged by trees."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, pairwise
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from auctionlake.llm.boosting import Trees, fit_trees
from auctionlake.llm.text import schema_with

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs and a look-behind keep long runs of digits linear; matches are the same.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates that the patterns above miss or refuse.
NUMBERS = re.compile(r"(?<![0-9])(?:\(?[0-9]++[)]?[ ()./-]{0,3}+)++")
DIGITS = re.compile(r"[0-9]+")
SPOKEN_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]{0,2}+(?=((?: ?[\[({]? ?(?:\.|dot|DOT) ?[\])}]? ?[0-9]{1,3}){3})(?![0-9]))")
BRACKET_AT = re.compile(r"[\[({] ?(?:at|AT|@) ?[\])}] ?")
SPOKEN_AT = re.compile(r" ?[\[({] ?(?:at|AT|@) ?[\])}] ?| (?:at|AT) ")
SPOKEN_LOCAL = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
SPOKEN_DOMAIN = re.compile(
    r"[A-Za-z0-9-]{1,63}(?:(?: ?[\[({] ?(?:dot|DOT|\.) ?[\])}] ?| (?:dot|DOT) |\.)[A-Za-z0-9-]{1,63}){1,4}"
)
# Words that tend to stand before each kind, and before numbers that are no personal data.
CUES = {
    "email": ("mail", "contact", "write", "reach", "schreib", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "client", "addr"),
    "card": ("card", "visa", "credit", "payment", "karte", "tarjeta", "carte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "ring", "sms", "telefon", "anruf", "llam", "appel"),
    "": ("version", "order", "isbn", "invoice", "date", "page", "ref", "item", "no.", "id", "total", "year"),
}


class Span(NamedTuple):
    """Personal data from code point ``start`` up to, not including, ``end``."""

    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of the four patterns, by kind and start."""
    spans, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            spans.append(Span("email", start, last))
        last = max(last, at + 1) if not domain else last
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            spans.append(Span("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append(Span("phone", *m.span()))
    return spans


def _number_candidates(text: str) -> list[np.ndarray]:
    """(kind, start, end) of every run of neighbouring groups of digits that is as long as a
    phone number, or as a card number and passes the Luhn check."""
    groups = [
        (number, *group.span())
        for number, chain in enumerate(NUMBERS.finditer(text)) if chain.end() - chain.start() >= 9
        for group in DIGITS.finditer(text, *chain.span())
    ]
    if not groups:
        return []
    chain, start, end = np.array(groups).T
    # Where a phone number starts that has a bracket around its first digits, or a plus before them.
    opens = [text[s - 1 : s] == "(" for _, s, _ in groups]
    close = np.array([text.find(")", s, s + 80) if o else -1 for o, (_, s, _) in zip(opens, groups, strict=True)])
    outer = start - opens
    outer, inner = (at - np.array([text[i - 1 : i] == "+" for i in at.tolist()]) for at in (outer, start))
    # Running sums of all digits, with every other one doubled: the odd ones first, then the even ones.
    digits = np.frombuffer("".join(text[s:e] for _, s, e in groups).encode(), np.uint8).astype(np.int64) - 48
    odd, doubled = np.arange(len(digits)) % 2 == 1, 2 * digits - 9 * (digits > 4)
    sums = np.array([np.append(0, np.cumsum(np.where(odd == side, doubled, digits))) for side in (True, False)])
    before = np.append(0, np.cumsum(end - start))
    found = []
    for more in range(min(19, len(groups))):
        first = np.arange(len(groups) - more)
        count = before[first + more + 1] - before[first]
        first = first[(chain[first] == chain[first + more]) & (count >= 9) & (count <= 19)]
        last, a, b = first + more, before[first], before[first + more + 1]
        side = (b - 1) % 2
        phone, card = b - a <= 15, (b - a >= 13) & ((sums[side, b] - sums[side, a]) % 10 == 0)
        begin = np.where((close[first] >= 0) & (close[first] < end[last]), outer[first], inner[first])
        for kind, fits, at in (("phone", phone, begin), ("card", card, start[first])):
            found.append(np.stack([np.full(fits.sum(), KINDS.index(kind)), at[fits], end[last][fits]], axis=1))
    return found


def candidates(text: str) -> np.ndarray:
    """Everything that might be personal data besides the patterns, overlaps included, as
    rows of (number of the kind, start, end)."""
    found = []
    for m in SPOKEN_IP.finditer(text):
        if all(int(part) <= 255 for part in [m[0], *DIGITS.findall(m[1])]):
            found.append((KINDS.index("ip"), m.start(), m.end(1)))
    # A bare "at" counts only where a "dot" is spelled out too.
    for m in (SPOKEN_AT if " dot " in text or " DOT " in text else BRACKET_AT).finditer(text):
        before = m.start() - (text[m.start() - 1 : m.start()] == " ")
        local = SPOKEN_LOCAL.search(text, max(0, before - 64), before)
        domain = SPOKEN_DOMAIN.match(text, m.end())
        if local and domain:
            found.append((KINDS.index("email"), local.start(), domain.end()))
    return np.concatenate([np.array(found, np.int64).reshape(-1, 3), *_number_candidates(text)])


def _open_candidates(text: str, base: list[Span]) -> tuple[bytearray, np.ndarray]:
    """Marks on the characters that ``base`` covers, and the candidates that touch none of them."""
    taken, found = bytearray(len(text)), candidates(text)
    for span in base:
        taken[span.start : span.end] = b"\1" * (span.end - span.start)
    if len(found) and base:
        covered = np.append(0, np.cumsum(np.frombuffer(taken, np.uint8), dtype=np.int64))
        found = found[covered[found[:, 2]] == covered[found[:, 1]]]
    return taken, found


def features(text: str, found: np.ndarray) -> Iterator[np.ndarray]:
    """Format of candidates and their surroundings, as a row of numbers each, some thousand at a time."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    running = lambda chars: np.append(0, np.cumsum(np.isin(codes[1:-1], [ord(c) for c in chars])))
    counts = [running(c) for c in ("-", ".", "/", " ", "(", ")", "[{", "+")]
    gaps = running(" ()./-+")
    edges = np.flatnonzero(np.diff(((codes >= 48) & (codes < 58)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sizes = np.append(ends - starts, [0, 0])

    def gap(left: np.ndarray, right: np.ndarray, near: np.ndarray) -> np.ndarray:
        """How a number is parted from the next one: 0 if there is none, more the wider they stand."""
        left, right = np.clip(left, 0, len(text)), np.clip(right, 0, len(text))
        width = right - left
        joined = (width > 0) & (width <= 6) & (gaps[right] - gaps[left] == width)
        return joined * np.where(width > 1, 4 + width, np.where(near == 32, 4, np.clip(near - 44, 0, 3)))

    cues: dict[int, list[bool]] = {}
    for low in range(0, len(found), 20_000):
        kind, start, end = found[low : low + 20_000].T
        first, stop = np.searchsorted(starts, start), np.searchsorted(ends, end, "right")
        n = stop - first
        bounds = np.stack([first, np.maximum(stop, first + 1)], axis=1).ravel()
        for at in np.unique(start).tolist():
            before = text[max(0, at - 32) : at].lower()
            cues[at] = [any(cue in before for cue in group) for group in CUES.values()]
        left, right = codes[start], codes[end + 1]
        near = [
            gap(np.append(ends, -9)[first - 1], start, left),
            gap(end, np.append(starts, len(text) + 9)[stop], right),
        ]
        yield np.stack([
            kind, end - start, n, *((n > i) * sizes[np.minimum(first + i, len(sizes) - 1)] for i in (0, 1, 2)),
            (n > 0) * sizes[stop - 1], (n > 0) * np.maximum.reduceat(sizes, bounds)[::2], (n > 0) * np.minimum.reduceat(sizes, bounds)[::2],
            codes[np.append(starts, 0)[first] + 1] == 48, codes[start + 1] == 43, codes[start + 1] == 40,
            *(c[end] - c[start] for c in counts),
            *(np.isin(side, [ord(c) for c in marks]) for side, marks in ((left, "$€#=/_"), (right, "%=/_"))),
            *([chr(c).isalnum() for c in side.tolist()] for side in (left, right)), *near,
            *np.array([cues[at] for at in start.tolist()]).T,
        ], axis=1).astype(float)


def _made_up(rng: Random, kind: str) -> tuple[str, bool]:
    """Personal data of a kind, or a look-alike for "", and whether it needs a cue to be told."""
    digits = lambda *sizes: ["".join(rng.choices("0123456789", k=size)) for size in sizes]
    if kind == "phone":
        a, b, c = digits(3, 3, 4)
        form = rng.randrange(7)
        plus = f"+{rng.randint(1, 99)}"
        return [
            f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{plus} ({a}) {b}-{c}", f"{plus} {a} {b}{c}", f"{plus} {a[:2]} {c} {b}{a[0]}",
            f"0{a[:2]} {b} {c}", f"0{a}/{b}{c}",
        ][form], form > 4
    if kind == "card":
        sizes = rng.choice([(16,), (16,), (4, 4, 4, 4), (4, 4, 4, 4), (4, 6, 5), (15,)])
        start = "".join(digits(sum(sizes) - 1))
        number = next(start + d for d in "0123456789" if luhn(start + d))
        ends = list(accumulate(sizes, initial=0))
        return rng.choice(" -").join(number[i:j] for i, j in pairwise(ends)), False
    if kind == "ip":
        dot = rng.choice([".", "[.]", "(.)", " . ", " dot ", " [dot] "])
        return dot.join(str(rng.randint(0, rng.choice([1, 10, 255, 255]))) for _ in range(4)), False
    day, month, year = rng.randint(1, 28), rng.randint(1, 12), rng.randint(1950, 2049)
    return rng.choice([
        lambda: " ".join(digits(4, 4, 4)), lambda: digits(rng.randint(9, 15))[0], lambda: "-".join(digits(4, 2, 2, 2)),
        lambda: ".".join(digits(3, 3, 3, 2)), lambda: f"{day}/{month}/{year} {digits(2)[0]}", lambda: "-".join(digits(3, 1, 2, 6)),
        lambda: f"{year}-{month:02}-{day:02} {digits(2)[0]}", lambda: f"{month:02}/{year % 100:02}", lambda: digits(rng.randint(1, 6))[0],
        lambda: rng.choice([" ", " ", "  ", " / ", " - ", "-", "."]).join(digits(*(rng.randint(1, 6) for _ in range(rng.randint(3, 9))))),
        lambda: ". ".join(str(i) for i in range(day, day + 5)), lambda: ".".join(str(rng.randint(0, 30)) for _ in range(5)),
    ])(), False


def _examples(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates in ``n`` made-up sentences with personal data, look-alikes and both side by
    side, as features and labels."""
    rng = Random(seed)
    word = lambda: "".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(3, 8)))
    text, real = "", set()
    for _ in range(n):
        text += "\n" * 32 + word() + " "
        if rng.random() < 0.4:
            if rng.random() < 0.5:
                at, dot = rng.choice([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" (at) ", "(dot)")])
                text += (rng.choice(CUES["email"]) if rng.random() < 0.7 else word()) + " "
                made = f"{word()}{at}{word()}{dot}{rng.choice(['com', 'org', 'net', 'de'])}"
                real.add(("email", len(text), len(text) + len(made)))
            else:
                host = rng.choice([word(), str(rng.randint(10, 99))])
                made = f"{word()} {rng.choice([word(), str(rng.randint(10, 99))])} at {rng.randint(0, 9) if host.isdigit() else word()}.{host}"
            text += made
        else:
            for number in range(rng.choice([1, 1, 2, 2, 3])):
                expires = number and kind == "card" and rng.random() < 0.5
                kind = "" if expires else rng.choice(["phone", "phone", "card", "card", "ip", "", "", ""])
                made, needs_cue = (f"{rng.randint(1, 12):02}/{rng.randint(20, 39)}", False) if expires else _made_up(rng, kind)
                if number:
                    text += rng.choice([" ", " ", " / ", " - ", ", "])
                if needs_cue or not number or rng.random() < 0.2:
                    known = needs_cue or rng.random() < (0.7 if kind else 0.6)
                    text += (rng.choice(CUES[kind]) if known else word()) + " "
                if kind:
                    real.add((kind, len(text), len(text) + len(made)))
                text += made
        text += f" {word()}"
    found = _open_candidates(text, pattern_spans(text))[1]
    labels = [float((KINDS[kind], start, end) in real) for kind, start, end in found.tolist()]
    return np.concatenate(list(features(text, found))), np.array(labels)


@cache
def fitted_judge(precision: float = 0.98) -> tuple[Trees, dict[str, float]]:
    """Trees that tell candidates from look-alikes, and each kind's threshold.

    A threshold is the lowest score above which that share of a second set of examples is
    personal data. Examples are made from fixed seeds, so every process fits the same trees.
    """
    trees = fit_trees(*_examples(1, 10_000), n_trees=40)
    rows, labels = _examples(2, 10_000)
    scores, thresholds = trees.scores(rows), {}
    for number, kind in enumerate(KINDS):
        own = np.flatnonzero(rows[:, 0] == number)
        order = own[np.argsort(-scores[own])]
        right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(scores[order[good[-1]]])) if len(good) else 2.0
    return trees, thresholds


def find_spans(text: str, judge: tuple[Trees, dict[str, float]]) -> tuple[list[Span], list[Span]]:
    """(pattern spans, all spans) of a text, each by kind and start.

    A candidate that overlaps a span already found is dropped; of overlapping candidates
    the one with the higher score stays, of equal ones the longest.
    """
    base = pattern_spans(text)
    taken, maybe = _open_candidates(text, base)
    trees, thresholds = judge
    if not len(maybe):
        return base, base
    scores = np.concatenate([trees.scores(rows) for rows in features(text, maybe)])
    good = np.flatnonzero(scores >= np.array([thresholds[kind] for kind in KINDS])[maybe[:, 0]])
    added = []
    for at in good[np.lexsort((maybe[good, 1], maybe[good, 1] - maybe[good, 2], -scores[good]))]:
        kind, start, end = maybe[at].tolist()
        span = Span(KINDS[kind], start, end)
        if taken.find(1, span.start, span.end) < 0:
            taken[span.start : span.end] = b"\1" * (span.end - span.start)
            added.append(span)
    return base, sorted([*base, *added], key=lambda s: (KINDS.index(s.kind), s.start))


SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans``: the personal data in its whole ``text``.

    Both list (kind, start, end) in code points, by kind (email, ip, card, phone) and start.
    The first holds strict pattern matches, the second also candidates in looser forms,
    such as "name (at) host (dot) com", that boosted trees accept. A null or empty text has
    none. Columns with these names are replaced; others stay.
    """
    docs = docs.drop("pattern_spans", "spans")
    own = docs.schema.fieldNames()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    judge = fitted_judge()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text or "", judge) for text in batch.column(own.index("text")).to_pylist()]
            columns = [pa.array([[s._asdict() for s in spans] for spans in side], kind) for side in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(columns or [pa.array([], kind)] * 2)], [*own, "pattern_spans", "spans"])

    return docs.mapInArrow(find, schema_with(docs, pattern_spans=SPAN_TYPE, spans=SPAN_TYPE))


def redact_spans(text: str, spans: list[Span]) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    parts, last = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= last:
            parts += [text[last : span.start], f"[{span.kind.upper()}]"]
        last = max(last, span.end)
    return "".join([*parts, text[last:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]``
    or ``[PHONE]``. Null texts stay null; all other columns stay as they are."""
    own = docs.schema.fieldNames()
    at = own.index("text")

    judge = fitted_judge()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redact_spans(t, find_spans(t, judge)[1]) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, own)

    return docs.mapInArrow(clean, docs.schema)
