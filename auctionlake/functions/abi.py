"""Event ABIs: signatures, topic hashes and decoding as column expressions.

A registry lists each contract's events as signatures such as
``Trade(address indexed owner,address sellToken,...,bytes orderUid)``. Topic hashes are
Keccak-256 of the canonical signature (types only), computed once on the driver for the
few signatures of the registry. Decoding then runs as one Spark expression per event:
words are sliced from the ``data`` hex text following the standard ABI layout, dynamic
values follow their byte offsets, and every offset and length is checked so that a
truncated payload is rejected instead of misread. When the stated offset of the first
dynamic argument does not fit the data but a tail packed right after the head does,
the packed tail is read (some producers count indexed arguments in that offset).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from auctionlake.functions import amounts
from auctionlake.functions.fingerprint import json_string

# ---------------------------------------------------------------------------
# Keccak-256 (the original padding used by Ethereum, not SHA3-256).

_ROUND_CONSTANTS = [
    0x0000000000000001, 0x0000000000008082, 0x800000000000808A, 0x8000000080008000,
    0x000000000000808B, 0x0000000080000001, 0x8000000080008081, 0x8000000000008009,
    0x000000000000008A, 0x0000000000000088, 0x0000000080008009, 0x000000008000000A,
    0x000000008000808B, 0x800000000000008B, 0x8000000000008089, 0x8000000000008003,
    0x8000000000008002, 0x8000000000000080, 0x000000000000800A, 0x800000008000000A,
    0x8000000080008081, 0x8000000000008080, 0x0000000080000001, 0x8000000080008008,
]
# Rotation offsets r[x][y] of the rho step.
_ROTATIONS = [
    [0, 36, 3, 41, 18],
    [1, 44, 10, 45, 2],
    [62, 6, 43, 15, 61],
    [28, 55, 25, 21, 56],
    [27, 20, 39, 8, 14],
]
_MASK = (1 << 64) - 1


def _rotl(v: int, n: int) -> int:
    return ((v << n) | (v >> (64 - n))) & _MASK if n else v


def _permute(a: list[list[int]]) -> None:
    for rc in _ROUND_CONSTANTS:
        c = [a[x][0] ^ a[x][1] ^ a[x][2] ^ a[x][3] ^ a[x][4] for x in range(5)]
        d = [c[(x - 1) % 5] ^ _rotl(c[(x + 1) % 5], 1) for x in range(5)]
        for x in range(5):
            for y in range(5):
                a[x][y] ^= d[x]
        b = [[0] * 5 for _ in range(5)]
        for x in range(5):
            for y in range(5):
                b[y][(2 * x + 3 * y) % 5] = _rotl(a[x][y], _ROTATIONS[x][y])
        for x in range(5):
            for y in range(5):
                a[x][y] = b[x][y] ^ ((~b[(x + 1) % 5][y]) & b[(x + 2) % 5][y])
        a[0][0] ^= rc


def keccak256(data: bytes) -> bytes:
    rate = 136
    msg = bytearray(data)
    msg.append(0x01)
    while len(msg) % rate:
        msg.append(0)
    msg[-1] |= 0x80
    state = [[0] * 5 for _ in range(5)]
    for off in range(0, len(msg), rate):
        block = msg[off : off + rate]
        for i in range(rate // 8):
            x, y = i % 5, i // 5
            state[x][y] ^= int.from_bytes(block[8 * i : 8 * i + 8], "little")
        _permute(state)
    out = b"".join(state[i % 5][i // 5].to_bytes(8, "little") for i in range(4))
    return out


# ---------------------------------------------------------------------------
# Types and signatures.


@dataclass(frozen=True)
class AbiType:
    kind: str  # uint, int, address, bool, fixedbytes, bytes, string, tuple, array
    bits: int = 0  # uint/int width, fixedbytes length in bytes
    components: tuple[tuple[str, AbiType], ...] = ()
    elem: AbiType | None = None
    length: int | None = None  # fixed array length; None for T[]

    @property
    def canonical(self) -> str:
        if self.kind in ("uint", "int"):
            return f"{self.kind}{self.bits}"
        if self.kind == "fixedbytes":
            return f"bytes{self.bits}"
        if self.kind == "tuple":
            return "(" + ",".join(t.canonical for _, t in self.components) + ")"
        if self.kind == "array":
            assert self.elem is not None
            return self.elem.canonical + (f"[{self.length}]" if self.length is not None else "[]")
        return self.kind

    @property
    def dynamic(self) -> bool:
        if self.kind in ("bytes", "string"):
            return True
        if self.kind == "array":
            assert self.elem is not None
            return self.length is None or self.elem.dynamic
        if self.kind == "tuple":
            return any(t.dynamic for _, t in self.components)
        return False

    @property
    def head_words(self) -> int:
        if self.dynamic:
            return 1
        if self.kind == "tuple":
            return sum(t.head_words for _, t in self.components)
        if self.kind == "array":
            assert self.elem is not None and self.length is not None
            return self.length * self.elem.head_words
        return 1


@dataclass(frozen=True)
class Param:
    name: str
    type: AbiType
    indexed: bool


@dataclass(frozen=True)
class EventSpec:
    name: str
    params: tuple[Param, ...] = field(default_factory=tuple)

    @property
    def canonical_signature(self) -> str:
        return f"{self.name}(" + ",".join(p.type.canonical for p in self.params) + ")"

    @property
    def topic(self) -> str:
        return "0x" + keccak256(self.canonical_signature.encode()).hex()

    @property
    def indexed(self) -> tuple[Param, ...]:
        return tuple(p for p in self.params if p.indexed)

    @property
    def unindexed(self) -> tuple[Param, ...]:
        return tuple(p for p in self.params if not p.indexed)


def _split_top(text: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in text:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


def _split_type_and_rest(text: str) -> tuple[str, str]:
    """Split ``'(address,bytes) order'`` or ``'uint256 indexed x'`` into type and rest."""
    text = text.strip()
    if text.startswith("("):
        depth = 0
        for i, ch in enumerate(text):
            depth += ch == "("
            depth -= ch == ")"
            if depth == 0:
                j = i + 1
                while j < len(text) and (text[j] == "[" or text[j] == "]" or text[j].isdigit()):
                    j += 1
                return text[:j], text[j:].strip()
        raise ValueError(f"unbalanced tuple in {text!r}")
    head, _, rest = text.partition(" ")
    return head, rest.strip()


def parse_type(text: str) -> AbiType:
    text = text.strip()
    if text.endswith("]"):
        base, _, dims = text[:-1].rpartition("[")
        return AbiType("array", elem=parse_type(base), length=int(dims) if dims else None)
    if text.startswith("("):
        inner = text[1:-1]
        comps = []
        for i, part in enumerate(_split_top(inner)):
            ctype, rest = _split_type_and_rest(part)
            name = rest.split()[-1] if rest else str(i)
            comps.append((name, parse_type(ctype)))
        return AbiType("tuple", components=tuple(comps))
    if text.startswith("uint"):
        return AbiType("uint", bits=int(text[4:] or 256))
    if text.startswith("int"):
        return AbiType("int", bits=int(text[3:] or 256))
    if text == "address":
        return AbiType("address")
    if text == "bool":
        return AbiType("bool")
    if text == "string":
        return AbiType("string")
    if text == "bytes":
        return AbiType("bytes")
    if text.startswith("bytes"):
        return AbiType("fixedbytes", bits=int(text[5:]))
    raise ValueError(f"unsupported ABI type {text!r}")


def parse_signature(signature: str) -> EventSpec:
    """Parse ``Name(type [indexed] [name], ...)``; unnamed arguments are named by position."""
    signature = signature.strip()
    name, _, rest = signature.partition("(")
    if not rest.endswith(")"):
        raise ValueError(f"bad event signature {signature!r}")
    params = []
    for i, part in enumerate(_split_top(rest[:-1])):
        ptype, tail = _split_type_and_rest(part)
        words = tail.split()
        indexed = "indexed" in words
        words = [w for w in words if w != "indexed"]
        params.append(Param(words[-1] if words else str(i), parse_type(ptype), indexed))
    return EventSpec(name.strip(), tuple(params))


def events_of_abi(abi_text: str) -> list[EventSpec]:
    """Events of a registry ABI (a JSON list of ``{"type": "event", "signature": ...}``;
    entries in the usual ``name``/``inputs`` form are accepted too). Anonymous events
    have no topic and are skipped."""
    specs = []
    for item in json.loads(abi_text):
        if item.get("type") != "event" or item.get("anonymous"):
            continue
        if "signature" in item:
            specs.append(parse_signature(item["signature"]))
        else:
            specs.append(parse_signature(_signature_from_inputs(item)))
    return specs


def _type_from_input(item: dict) -> str:
    t = item["type"]
    if t.startswith("tuple"):
        inner = ",".join(f"{_type_from_input(c)} {c.get('name') or i}" for i, c in enumerate(item["components"]))
        return f"({inner}){t[5:]}"
    return t


def _signature_from_inputs(item: dict) -> str:
    args = []
    for i, inp in enumerate(item.get("inputs", [])):
        words = [_type_from_input(inp)]
        if inp.get("indexed"):
            words.append("indexed")
        words.append(inp.get("name") or str(i))
        args.append(" ".join(words))
    return f"{item['name']}(" + ",".join(args) + ")"


# ---------------------------------------------------------------------------
# Decoding as column expressions.
#
# A log's ``data`` is first cut into 32-byte words once per row (``words``: hex text
# per word; ``smalls``: each word as a bigint when it is a plausible offset or length,
# else NULL). Every argument is then a short expression over word indexes, so the
# expression for a whole registry stays small. A reference past the last word yields
# NULL, and any NULL part makes the whole ``args`` NULL, which marks the log as not
# fitting its event.

# Offsets and lengths above this cannot address a real payload; capping them keeps
# every derived string position inside the 32-bit range Spark uses for positions.
_MAX_SMALL = 1 << 28


def word_columns(data: Column) -> tuple[Column, Column]:
    """(digits, words) for lowercase ``0x`` data text."""
    digits = F.substring(data, 3, 1 << 30)
    n_words = F.floor(F.greatest(F.length(data) - 2, F.lit(0)) / 64).cast("int")
    words = F.when(
        n_words > 0,
        F.transform(F.sequence(F.lit(0), n_words - 1), lambda i: F.substring(data, i * 64 + 3, 64)),
    ).otherwise(F.array().cast("array<string>"))
    return digits, words


def small_values(words: Column) -> Column:
    """Each word as a bigint when it is below ``_MAX_SMALL``, else NULL."""
    return F.transform(
        words,
        lambda w: F.when(
            F.substring(w, 1, 56) == F.lit("0" * 56), F.conv(F.substring(w, 57, 8), 16, 10).cast("bigint")
        ),
    )


class _Words:
    """Expressions over the per-row ``words`` / ``smalls`` arrays and ``digits`` text."""

    def __init__(self, digits: Column, words: Column, smalls: Column):
        self.digits = digits
        self.words = words
        self.smalls = smalls

    def word(self, k: Column) -> Column:
        return F.get(self.words, k.cast("int"))

    def small(self, k: Column) -> Column:
        v = F.get(self.smalls, k.cast("int"))
        return F.when(v < F.lit(_MAX_SMALL), v)

    def offset_words(self, k: Column) -> Column:
        """A byte offset stored at word ``k``, in words; NULL unless word-aligned."""
        off = self.small(k)
        return F.when(off % 32 == 0, (off / 32).cast("bigint"))

    def basic(self, t: AbiType, w: Column) -> Column:
        if t.kind == "address":
            return F.concat(F.lit('"0x'), F.substring(w, 25, 40), F.lit('"'))
        if t.kind == "bool":
            return F.when(w.rlike(r"^0*\z"), F.lit("false")).when(w.isNotNull(), F.lit("true"))
        if t.kind == "uint":
            if t.bits <= 64:
                return F.conv(F.substring(w, 49, 16), 16, 10)
            return F.when(w.isNotNull(), amounts.hex_word_to_decimal(w))
        if t.kind == "int":
            return F.when(w.isNotNull(), amounts.signed_word_to_decimal(w, t.bits))
        if t.kind == "fixedbytes":
            return F.concat(F.lit('"0x'), F.substring(w, 1, 2 * t.bits), F.lit('"'))
        raise ValueError(t.kind)

    def value(self, t: AbiType, base: Column, head: Column) -> Column:
        """JSON of a value whose head word is ``head`` inside a tuple starting at word
        ``base``."""
        if t.dynamic:
            return self.tail(t, base + self.offset_words(head))
        return self.static(t, head)

    def static(self, t: AbiType, head: Column) -> Column:
        if t.kind == "tuple":
            return self.tuple_at(t, head)
        if t.kind == "array":
            assert t.elem is not None and t.length is not None
            step = t.elem.head_words
            return _json_list([self.static(t.elem, head + step * i) for i in range(t.length)])
        return self.basic(t, self.word(head))

    def tuple_at(self, t: AbiType, start: Column) -> Column:
        fields, pos = {}, 0
        for name, ct in t.components:
            fields[name] = self.value(ct, start, start + pos)
            pos += ct.head_words
        return _json_object(fields)

    def tail(self, t: AbiType, at: Column) -> Column:
        """JSON of a dynamic value whose tail starts at word ``at``."""
        if t.kind in ("bytes", "string"):
            length = self.small(at)
            start = (at + 1) * 64
            fits = start + length * 2 <= F.length(self.digits)
            body = F.when(fits, F.substring(self.digits, (start + 1).cast("int"), (length * 2).cast("int")))
            if t.kind == "bytes":
                return F.concat(F.lit('"0x'), body, F.lit('"'))
            return json_string(F.make_valid_utf8(F.unhex(body).cast("string")), keep_null=True)
        if t.kind == "tuple":
            return self.tuple_at(t, at)
        if t.kind == "array":
            assert t.elem is not None
            elem, step = t.elem, t.elem.head_words
            if t.length is not None:
                return _json_list([self.value(elem, at, at + step * i) for i in range(t.length)])
            count = self.small(at)
            first = at + 1
            items = F.transform(
                F.sequence(F.lit(0).cast("bigint"), F.greatest(count - 1, F.lit(0).cast("bigint"))),
                lambda i: self.value(elem, first, first + i * step),
            )
            joined = F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
            complete = F.forall(items, lambda x: x.isNotNull())
            return F.when(count == 0, F.lit("[]")).when(complete, joined)
        raise ValueError(t.kind)


def _json_object(fields: dict[str, Column]) -> Column:
    """Compact sorted-key JSON object; NULL when any value is NULL."""
    if not fields:
        return F.lit("{}")
    parts: list[Column] = [F.lit("{")]
    for i, key in enumerate(sorted(fields)):
        parts.append(F.lit(("," if i else "") + json.dumps(key) + ":"))
        parts.append(fields[key])
    parts.append(F.lit("}"))
    return F.concat(*parts)


def _json_list(items: list[Column]) -> Column:
    if not items:
        return F.lit("[]")
    parts: list[Column] = [F.lit("[")]
    for i, item in enumerate(items):
        if i:
            parts.append(F.lit(","))
        parts.append(item)
    parts.append(F.lit("]"))
    return F.concat(*parts)


def decode_event(
    spec: EventSpec, topics: Column, digits: Column, words: Column, smalls: Column
) -> tuple[Column, Column]:
    """Expressions for one event: (args JSON or NULL, reject reason).

    ``topics`` holds the lowercase topics; ``digits``/``words``/``smalls`` come from
    :func:`word_columns` and :func:`small_values`. Indexed ``bytes``, ``string`` and
    array arguments keep their topic hash. When the first dynamic argument's stated
    offset does not lead to a readable value but a tail packed right after the head
    does, the packed tail is read (some producers count indexed arguments in that
    offset).
    """
    w = _Words(digits, words, smalls)
    fields: dict[str, Column] = {}
    for i, p in enumerate(spec.indexed):
        topic = F.get(topics, i + 1)
        hashed = p.type.dynamic or p.type.kind in ("tuple", "array")
        if hashed:
            fields[p.name] = F.concat(F.lit('"'), topic, F.lit('"'))
        else:
            fields[p.name] = w.basic(p.type, F.substring(topic, 3, 64))
    head_end = sum(p.type.head_words for p in spec.unindexed)
    zero = F.lit(0).cast("bigint")
    pos = 0
    first_dynamic = True
    for p in spec.unindexed:
        at = F.lit(pos).cast("bigint")
        value = w.value(p.type, zero, at)
        if p.type.dynamic and first_dynamic:
            value = F.coalesce(value, w.tail(p.type, F.lit(head_end).cast("bigint")))
            first_dynamic = False
        fields[p.name] = value
        pos += p.type.head_words
    args = _json_object(fields)
    topics_ok = F.size(topics) == F.lit(1 + len(spec.indexed))
    args = F.when(topics_ok & (F.size(words) >= F.lit(head_end)), args)
    reason = F.when(~topics_ok, F.lit("wrong topic count")).otherwise(F.lit("data does not fit the event"))
    return args, reason
