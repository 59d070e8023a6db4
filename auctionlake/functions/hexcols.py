"""Hex identifiers and hex quantities as column expressions.

Addresses are 20 bytes, hashes 32 and order uids 56; all are kept as lowercase text
with a ``0x`` prefix. Regexes end with ``\\z`` because ``$`` also accepts a trailing
newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BYTES = 20
HASH_BYTES = 32
UID_BYTES = 56


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_prefix(col: Column | str) -> Column:
    """Lowercase and add a missing ``0x``; NULL stays NULL."""
    low = F.lower(_c(col))
    return F.when(low.startswith("0x"), low).otherwise(F.concat(F.lit("0x"), low))


def is_hex(col: Column | str, n_bytes: int | None = None) -> Column:
    """True when the text is ``0x`` plus hex digits (of exactly ``n_bytes`` if given)."""
    body = "[0-9a-f]*" if n_bytes is None else "[0-9a-f]{%d}" % (2 * n_bytes)
    return F.coalesce(_c(col).rlike(r"^0x" + body + r"\z"), F.lit(False))


def clean_hex(col: Column | str, n_bytes: int | None = None) -> Column:
    """Normalized identifier, or NULL when it is not hex of the expected length."""
    norm = with_prefix(col)
    return F.when(is_hex(norm, n_bytes), norm)


def address(col: Column | str) -> Column:
    return clean_hex(col, ADDRESS_BYTES)


def hash32(col: Column | str) -> Column:
    return clean_hex(col, HASH_BYTES)


def order_uid(col: Column | str) -> Column:
    return clean_hex(col, UID_BYTES)


def hex_quantity(col: Column | str) -> Column:
    """A JSON-RPC quantity such as ``0x1b4`` as a bigint; NULL when it does not parse
    or does not fit a signed 64-bit integer."""
    low = F.lower(_c(col))
    digits = F.substring(low, 3, 1 << 20)
    digits = F.when(digits.startswith("0") & (digits != F.lit("0")), F.regexp_replace(digits, r"^0+(?=[0-9a-f])", "")).otherwise(digits)
    ok = low.rlike(r"^0x[0-9a-f]+\z") & (
        (F.length(digits) < 16) | ((F.length(digits) == 16) & (F.substring(digits, 1, 1) < F.lit("8")))
    )
    return F.when(ok, F.conv(digits, 16, 10).cast("bigint"))


def hex_digits(col: Column | str) -> Column:
    """The digits after ``0x`` of normalized hex text."""
    return F.substring(_c(col), 3, 1 << 30)
