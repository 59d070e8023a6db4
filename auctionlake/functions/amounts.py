"""Exact unsigned 256-bit amounts as decimal digit strings.

Spark decimals stop at 38 digits and ``conv`` at 64 bits, while token amounts reach
2^256-1 (78 digits). Amounts are therefore stored as digit strings and computed on
little-endian arrays of base-10^9 limbs with higher-order functions, which stay in
the JVM. Nine limbs hold 81 digits, enough for any 256-bit value.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^256 - 1, the largest amount a uint256 can hold.
UINT256_MAX = "115792089237316195423570985008687907853269984665640564039457584007913129639935"

LIMB = 1_000_000_000
N_LIMBS = 9
TWO_32 = 4_294_967_296


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _div_limb(v: Column) -> Column:
    """Exact ``v div 10^9`` for a non-negative bigint (decimal avoids double rounding)."""
    return F.floor(v.cast("decimal(20,0)") / F.lit(LIMB)).cast("bigint")


def _carry(limbs: Column, mult: int | None, first_carry: Column | None) -> Column:
    """One pass over little-endian limbs computing ``limb * mult + carry`` with carry
    propagation; returns the new limbs (the final carry is appended when non-zero)."""
    init = F.struct(
        (first_carry if first_carry is not None else F.lit(0).cast("bigint")).alias("c"),
        F.array().cast("array<bigint>").alias("o"),
    )

    def step(st: Column, x: Column) -> Column:
        v = (x * F.lit(mult) if mult else x) + st["c"]
        q = _div_limb(v)
        return F.struct(q.alias("c"), F.array_append(st["o"], v - q * F.lit(LIMB)).alias("o"))

    def finish(st: Column) -> Column:
        c = st["c"]
        high = _div_limb(c)
        return (
            F.when(c >= F.lit(LIMB), F.concat(st["o"], F.array(c - high * F.lit(LIMB), high)))
            .when(c > 0, F.array_append(st["o"], c))
            .otherwise(st["o"])
        )

    return F.aggregate(limbs, init, step, finish)


def limbs_to_digits(limbs: Column) -> Column:
    """Little-endian base-10^9 limbs to a digit string without leading zeros."""
    joined = F.array_join(F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), 9, "0")), "")
    return F.coalesce(F.nullif(F.regexp_replace(joined, r"^0+", ""), F.lit("")), F.lit("0"))


def hex_to_limbs(hex_digits: Column, n_chunks: int = 8) -> Column:
    """Hex digits (no prefix, up to ``8 * n_chunks`` of them) to base-10^9 limbs."""
    padded = F.lpad(hex_digits, 8 * n_chunks, "0")
    chunks = F.transform(
        F.sequence(F.lit(0), F.lit(n_chunks - 1)),
        lambda i: F.conv(padded.substr(i * 8 + 1, F.lit(8)), 16, 10).cast("bigint"),
    )
    zero = F.array_repeat(F.lit(0).cast("bigint"), 1)
    return F.aggregate(chunks, zero, lambda acc, chunk: _carry(acc, TWO_32, chunk))


def hex_word_to_decimal(hex_digits: Column | str) -> Column:
    """A big-endian unsigned hex word (up to 64 digits, no prefix) as decimal text.

    Values below 2^120 (nearly all token amounts) are computed with plain decimal
    arithmetic, which stays in generated code; larger ones take the exact limb path.
    """
    h = F.lpad(_c(hex_digits), 64, "0")
    high = F.conv(F.substring(h, 35, 15), 16, 10).cast("decimal(20,0)")
    low = F.conv(F.substring(h, 50, 15), 16, 10).cast("decimal(20,0)")
    small = (high * F.lit(2**60).cast("decimal(20,0)") + low).cast("decimal(38,0)").cast("string")
    fits = F.substring(h, 1, 34) == F.lit("0" * 34)
    return F.when(fits, small).otherwise(limbs_to_digits(hex_to_limbs(h)))


def digits_to_limbs(digits: Column | str) -> Column:
    """A digit string of up to 81 digits to nine little-endian base-10^9 limbs."""
    padded = F.lpad(_c(digits), 9 * N_LIMBS, "0")
    return F.transform(
        F.sequence(F.lit(0), F.lit(N_LIMBS - 1)),
        lambda j: padded.substr((F.lit(N_LIMBS - 1) - j) * 9 + 1, F.lit(9)).cast("bigint"),
    )


def _without_zeros(digits: Column) -> Column:
    """Digit text without leading zeros; only the few texts that have some are rewritten."""
    padded = digits.startswith("0") & (digits != F.lit("0"))
    return F.when(padded, F.regexp_replace(digits, r"^0+(?=[0-9])", "")).otherwise(digits)


def is_amount(digits: Column | str) -> Column:
    """True when the text is a decimal integer in 0..2^256-1."""
    s = _c(digits)
    stripped = _without_zeros(s)
    n_digits = F.length(stripped)
    return F.coalesce(
        s.rlike(r"^[0-9]+\z") & ((n_digits < 78) | ((n_digits == 78) & (stripped <= F.lit(UINT256_MAX)))),
        F.lit(False),
    )


def canonical_amount(digits: Column | str) -> Column:
    """Digit text without leading zeros, NULL unless it is a valid uint256."""
    s = _c(digits)
    return F.when(is_amount(s), _without_zeros(s))


def sum_amounts(amounts: Column) -> Column:
    """Exact sum of an array of digit strings (NULL elements count as zero). Most sums have one
    element or none; only longer ones need limbs."""
    zeros = F.array_repeat(F.lit(0).cast("bigint"), N_LIMBS)
    total = F.aggregate(
        amounts,
        zeros,
        lambda acc, s: F.zip_with(acc, digits_to_limbs(F.coalesce(s, F.lit("0"))), lambda a, b: a + b),
    )
    only = F.regexp_replace(F.coalesce(F.get(amounts, 0), F.lit("0")), r"^0+(?=[0-9])", "")
    return F.when(F.size(amounts) > 1, limbs_to_digits(_carry(total, None, None))).otherwise(only)


def signed_word_to_decimal(hex_digits: Column | str, bits: int = 256) -> Column:
    """A two's-complement signed word (64 hex digits) as decimal text."""
    h = _c(hex_digits)
    if bits <= 64:
        return F.conv(h.substr(F.lit(49), F.lit(16)), 16, -10)
    negative = F.substring(h, 1, 1).isin("8", "9", "a", "b", "c", "d", "e", "f")
    flipped = F.translate(h, "0123456789abcdef", "fedcba9876543210")
    magnitude = limbs_to_digits(
        _carry(hex_to_limbs(flipped), None, F.lit(1).cast("bigint"))
    )
    return F.when(negative, F.concat(F.lit("-"), magnitude)).otherwise(hex_word_to_decimal(h))


# Sums over rows: amounts are cut into three pieces of 26 digits, greatest first, whose sums fit
# Spark's decimals for a million million rows. Sums and differences of pieces are exact, and are
# brought into order only at the end.
PIECE_DIGITS = 26
PIECES = 3


def pieces(digits: Column | str) -> list[Column]:
    """A digit string of up to 78 digits as three decimals; NULL counts as zero."""
    padded = F.lpad(F.coalesce(_c(digits), F.lit("0")), PIECES * PIECE_DIGITS, "0")
    return [F.substring(padded, 1 + i * PIECE_DIGITS, PIECE_DIGITS).cast("decimal(38,0)") for i in range(PIECES)]


def _in_order(high: Column, middle: Column, low: Column) -> list[Column]:
    """The same value with the two lower pieces between 0 and 10^26; the first has its sign."""
    base = F.lit(Decimal(10**PIECE_DIGITS)).cast("decimal(27,0)")
    out = []
    for piece in (low, middle):
        piece = piece if not out else piece + carry
        rest = F.pmod(piece, base)
        carry = F.call_function("div", piece - rest, base)
        out.append(rest)
    return [high + carry, out[1], out[0]]


def pieces_are_positive(values: Sequence[Column]) -> Column:
    """Whether the value is above zero."""
    high, middle, low = _in_order(*values)
    return (high > 0) | ((high == 0) & ((middle > 0) | (low > 0)))


def pieces_to_digits(values: Sequence[Column]) -> Column:
    """Pieces of a value that is not negative as a digit string; it may pass 2^256."""
    high, *rest = _in_order(*values)
    text = F.concat(high.cast("decimal(38,0)").cast("string"), *[F.lpad(r.cast("decimal(26,0)").cast("string"), PIECE_DIGITS, "0") for r in rest])
    return F.regexp_replace(text, r"^0+(?=[0-9])", "")


def exact_sum(digits: Column | str) -> Column:
    """Aggregate: the exact sum of digit strings of up to 78 digits."""
    return pieces_to_digits([F.sum(piece) for piece in pieces(digits)])


def _whole(function):
    """An Arrow function over digit strings, computed with Python's whole numbers; NULL if one of
    them is NULL."""

    def run(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        out = (None if None in row else function(*map(int, row)) for row in rows)
        return pa.array([None if value is None else str(value) for value in out], pa.string())

    return F.arrow_udf(run, "string")


def minus(a: Column | str, b: Column | str) -> Column:
    """a - b of digit strings of any length, with a minus sign if negative."""
    return _whole(lambda a, b: a - b)(_c(a), _c(b))


def ratio(a: Column | str, b: Column | str, divisor: Column | str, up: bool = False) -> Column:
    """a b / divisor of digit strings, rounded down to a whole number, or up; the product may pass
    2^256. NULL if the divisor is zero."""
    exact = (lambda a, b, c: -(-a * b // c) if c else None) if up else (lambda a, b, c: a * b // c if c else None)
    return _whole(exact)(_c(a), _c(b), _c(divisor))
