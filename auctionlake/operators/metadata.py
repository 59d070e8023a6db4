"""App data, native prices, token metadata and the API payload archive.

* App-data documents are stored as canonical JSON keyed by their hash.
* Native prices form a time series: one row per token and observation time.
* Token metadata comes from the ERC-20 ``name``, ``symbol`` and ``decimals`` call
  results, decoded as ABI strings (falling back to zero-padded ``bytes32``) and words.
* The archive keeps each distinct response body once per key, with its latest sighting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake.functions import hexcols as H
from auctionlake.functions.fingerprint import canonical_json, sha256_hex
from auctionlake.operators.versions import latest_by_key
from auctionlake.sources.tables import SCOPE

# ERC-20 call selectors: name(), symbol(), decimals().
NAME_SELECTOR = "0x06fdde03"
SYMBOL_SELECTOR = "0x95d89b41"
DECIMALS_SELECTOR = "0x313ce567"


def normalize_app_data(responses: DataFrame, source: str = "api") -> DataFrame:
    """Latest ``app_data`` response per (scope, hash) as canonical JSON."""
    rows = responses.where(F.col("endpoint") == "app_data").select(
        *SCOPE, F.lower("source_key").alias("app_data_hash"), "observed_at", "payload"
    )
    latest = latest_by_key(rows, SCOPE + ["app_data_hash"], [F.col("observed_at").desc(), F.col("payload").desc()])
    return (
        latest.select(
            *SCOPE, "app_data_hash", canonical_json("payload").alias("full_app_data"), F.lit(source).alias("source")
        )
        .where(F.col("full_app_data").isNotNull())
    )


def price_member(payload: Column) -> Column:
    """The price in a ``native_price`` body exactly as written: the ``price`` member of
    an object, or the body itself when it is a bare number. NULL for ``{}`` and nulls.
    The number is cut from the text (a JSON parser would re-format it)."""
    t = F.trim(payload)
    number = r"(-?[0-9][0-9.eE+-]*)"
    member = F.regexp_extract(t, r'^\{.*"price"\s*:\s*' + number + r"\s*[,}]", 1)
    bare = F.regexp_extract(t, "^" + number + r"\z", 1)
    price = F.when(t.startswith("{"), member).otherwise(bare)
    return F.when(price != "", price)


def snapshot_native_prices(responses: DataFrame, source: str = "api") -> DataFrame:
    """One price per (scope, token, observation time); empty bodies are skipped."""
    rows = responses.where(F.col("endpoint") == "native_price").select(
        *SCOPE,
        H.with_prefix("source_key").alias("token"),
        "observed_at",
        price_member(F.col("payload")).alias("native_price"),
        F.lit(source).alias("source"),
    )
    return rows.where(F.col("native_price").isNotNull()).dropDuplicates(SCOPE + ["token", "observed_at"])


def latest_native_prices(prices: DataFrame) -> DataFrame:
    """The most recent price per (scope, token) as a double."""
    latest = latest_by_key(
        prices, SCOPE + ["token"], [F.col("observed_at").desc(), F.col("native_price").desc()]
    )
    return latest.select(*SCOPE, "token", "observed_at", F.col("native_price").try_cast("double").alias("price"))


def archive_api_payloads(*documents: DataFrame) -> DataFrame:
    """Content-addressed archive: one row per (scope, endpoint, lowercase key, body
    hash) with the latest observation of that body."""
    union = None
    for docs in documents:
        part = docs.select(*SCOPE, "endpoint", F.lower("source_key").alias("source_key"), "payload", "observed_at")
        union = part if union is None else union.unionByName(part)
    hashed = union.withColumn("payload_hash", sha256_hex(F.col("payload")))
    return hashed.groupBy(*SCOPE, "endpoint", "source_key", "payload_hash").agg(
        F.any_value("payload").alias("payload"), F.max("observed_at").alias("observed_at")
    )


def _hex_body(result: Column) -> Column:
    """The hex digits of a call result; NULL unless ``0x`` plus an even number of hex
    digits."""
    low = F.lower(F.trim(result))
    return F.when(low.rlike(r"^0x([0-9a-f]{2})*\z"), F.substring(low, 3, 1 << 30))


def _small_word(h: Column, pos: Column) -> Column:
    """The word at hex position ``pos`` (0-based) as a bigint when it fits 40 bits."""
    w = F.substring(h, pos + 1, 64)
    fits = (F.length(w) == 64) & (F.substring(w, 1, 54) == F.lit("0" * 54))
    return F.when(fits, F.conv(F.substring(w, 55, 10), 16, 10).cast("bigint"))


def decode_text_result(result: Column) -> Column:
    """An ERC-20 text answer: an ABI dynamic string when one parses, even an empty one,
    else a ``bytes32`` with trailing zero bytes cut. Invalid UTF-8 becomes U+FFFD.
    NULL for no answer (``0x``, all zeros, unreadable)."""
    h = _hex_body(result)
    n = F.length(h)
    off = _small_word(h, F.lit(0))
    length = _small_word(h, off * 2)
    body_end = off * 2 + 64 + length * 2
    dyn_ok = (n != 64) & off.isNotNull() & length.isNotNull() & (body_end <= n)
    dyn_text = F.make_valid_utf8(F.unhex(F.substring(h, off * 2 + 65, length * 2)).cast("string"))
    head = F.substring(h, 1, 64)
    trimmed = F.regexp_extract(head, r"^((?:[0-9a-f]{2})*?)(?:00)*\z", 1)
    fixed = F.when((n >= 64) & (F.length(trimmed) > 0), F.make_valid_utf8(F.unhex(trimmed).cast("string")))
    return F.when(h.rlike("[^0]"), F.when(dyn_ok, dyn_text).otherwise(fixed))


def decode_decimals_result(result: Column) -> Column:
    """An ERC-20 ``decimals`` answer clamped to 0..255; NULL when there is no word."""
    h = _hex_body(result)
    w = F.substring(h, 1, 64)
    small = F.substring(w, 1, 62) == F.lit("0" * 62)
    return F.when(F.length(w) == 64, F.when(small, F.conv(F.substring(w, 63, 2), 16, 10).cast("int")).otherwise(255))


def build_token_metadata(calls: DataFrame, source: str = "rpc") -> DataFrame:
    """One row per (scope, token) that answered at least one of the three calls."""
    rows = calls.select(
        *SCOPE, H.with_prefix("token").alias("token"), F.lower("selector").alias("selector"), "observed_at", "result"
    )
    latest = latest_by_key(
        rows, SCOPE + ["token", "selector"], [F.col("observed_at").desc(), F.col("result").desc()]
    )
    sel = F.col("selector")
    # Each call result is decoded once: the text and word readings are computed in a
    # generator, so the three columns below refer to them instead of repeating them.
    answers = latest.select(
        *SCOPE,
        "token",
        "selector",
        F.inline(
            F.array(
                F.struct(
                    decode_text_result(F.col("result")).alias("text"),
                    decode_decimals_result(F.col("result")).alias("number"),
                )
            )
        ),
    )
    decoded = answers.select(
        *SCOPE,
        "token",
        F.when(sel == NAME_SELECTOR, F.col("text")).alias("name"),
        F.when(sel == SYMBOL_SELECTOR, F.col("text")).alias("symbol"),
        F.when(sel == DECIMALS_SELECTOR, F.col("number")).alias("decimals"),
    )
    per_token = decoded.groupBy(*SCOPE, "token").agg(
        F.max("symbol").alias("symbol"), F.max("name").alias("name"), F.max("decimals").alias("decimals")
    )
    answered = F.col("symbol").isNotNull() | F.col("name").isNotNull() | F.col("decimals").isNotNull()
    return per_token.where(answered).select(
        *SCOPE,
        "token",
        F.coalesce("symbol", F.lit("")).alias("symbol"),
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("decimals", F.lit(0)).cast("int").alias("decimals"),
        F.lit(source).alias("source"),
    )
