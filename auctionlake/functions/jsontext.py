"""Reading loosely shaped JSON documents with native expressions.

API bodies are stored as text. A field read into a ``string`` slot of ``from_json``
keeps its raw JSON text whatever its type (numbers stay digits, objects and arrays stay
JSON), so one string schema reads every variant of a document and later expressions
decide what each value means. Nothing here infers a schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def string_fields(names: Sequence[str]) -> str:
    """A DDL struct schema with every field read as text."""
    return ", ".join(f"`{n}` string" for n in names)


def parse_object(text: Column | str, names: Sequence[str]) -> Column:
    """Struct of the named members of a JSON object, each as text; NULL when the text
    is not a JSON object."""
    t = F.trim(_c(text))
    return F.when(t.startswith("{"), F.from_json(t, string_fields(names)))


def array_elements(text: Column | str) -> Column:
    """Elements of a JSON array as raw JSON text each; NULL when not an array."""
    t = F.trim(_c(text))
    return F.when(t.startswith("["), F.from_json(t, "array<string>"))


def objects_of(text: Column | str) -> Column:
    """A JSON object as a one-element list, or the elements of a JSON array; NULL for
    anything else (scalars, malformed text)."""
    t = F.trim(_c(text))
    return F.when(t.startswith("{"), F.array(t)).when(t.startswith("["), F.from_json(t, "array<string>"))


def truthy(text: Column) -> Column:
    """Python truthiness of a JSON value read as text: NULL, '', 0, false, [] and {}
    are false."""
    t = F.trim(text)
    return F.coalesce(
        ~(
            t.isin("", "0", "false", "[]", "{}", "0.0", "null")
        ),
        F.lit(False),
    )


def first_truthy(*cols: Column) -> Column:
    """The first value that is truthy in Python's sense (``a or b or ...``)."""
    expr = None
    for c in cols:
        expr = F.when(truthy(c), c) if expr is None else expr.when(truthy(c), c)
    return expr


def is_json_text_string(text: Column) -> Column:
    """True when a raw member text is not an object, array or number (best effort:
    strings arrive unquoted from a string slot)."""
    t = F.trim(text)
    return ~(t.startswith("{") | t.startswith("["))


def is_empty_array(text: Column | str) -> Column:
    """Whether the text is a JSON array without elements."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c.rlike(r"^\s*\[\s*\]\s*\z"), F.lit(False))
