"""Canonical JSON and SHA-256 fingerprints.

Identities such as ``work_id``, ``event_id`` and ``immutable_hash`` are SHA-256 hex of
compact JSON with sorted keys and ASCII escapes (the layout of Python's
``json.dumps(value, sort_keys=True, separators=(",", ":"))``). Fixed-shape identities
are built with native string expressions; free-form documents, whose nesting is not
known in advance, go through one Arrow-batched helper.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_string(col: Column | str, keep_null: bool = False) -> Column:
    """A JSON string literal for the text (NULL renders as ``null``, or stays NULL
    with ``keep_null``).

    Jackson escapes quotes, backslashes and control characters as Python does; text
    outside ASCII is left as is, so use :func:`canonical_json` for free text.
    """
    rendered = F.to_json(F.array(_c(col)))
    # Identifiers, amounts and names have nothing to escape; most texts are such.
    plain = _c(col).rlike(r"^[0-9A-Za-z_]*\z")
    body = F.when(plain, F.concat(F.lit('"'), _c(col), F.lit('"'))).otherwise(rendered.substr(F.lit(2), F.length(rendered) - 2))
    if keep_null:
        return F.when(_c(col).isNotNull(), body)
    return F.when(_c(col).isNull(), F.lit("null")).otherwise(body)


def json_number(col: Column | str) -> Column:
    return F.coalesce(_c(col).cast("string"), F.lit("null"))


def json_bool(col: Column | str) -> Column:
    return F.when(_c(col).isNull(), F.lit("null")).when(_c(col), F.lit("true")).otherwise(F.lit("false"))


def json_array(parts: Sequence[Column]) -> Column:
    """Compact JSON array from already-rendered JSON values."""
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def json_object(fields: dict[str, Column]) -> Column:
    """Compact JSON object from already-rendered values, keys sorted."""
    parts = []
    for key in sorted(fields):
        parts.append(F.concat(F.lit(json.dumps(key) + ":"), fields[key]))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def sha256_hex(col: Column) -> Column:
    return F.sha2(col, 256)


def scoped_key_id(environment: Column | str, chain_id: Column | str, kind: Column | str, key: Column | str) -> Column:
    """Stable id of an enrichment key: SHA-256 of ``[environment, chain_id, kind, lower(key)]``."""
    return sha256_hex(
        json_array([json_string(environment), json_number(chain_id), json_string(kind), json_string(F.lower(_c(key)))])
    )


def _canonical_udf():
    """Build the Arrow-batched canonicalizer. The body is a nested function so that it
    is shipped to Python workers by value and needs no package install there."""

    def canonical(texts: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return None
            try:
                value = json.loads(text)
            except (ValueError, TypeError):
                return None
            return json.dumps(value, sort_keys=True, separators=(",", ":"))

        return texts.map(one)

    return F.pandas_udf(canonical, T.StringType())


canonical_json = _canonical_udf()
canonical_json.__doc__ = (
    "Re-serialize JSON text with sorted keys, no spaces and ASCII escapes; NULL when the "
    "text is not JSON."
)
