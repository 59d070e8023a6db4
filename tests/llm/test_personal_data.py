"""All personal data here is made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from auctionlake.llm.personal_data import (
    find_spans, fitted_judge, luhn, pattern_spans, redact, redact_spans, with_personal_data,
)


def plain_spans(text):
    """The four patterns as written, with checks on each match."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, rule, good in rules for m in re.finditer(rule, text) if good(m[0])]


def test_patterns_match_their_definition():
    rng = random.Random(8)
    pieces = ["a", "b.c", "@", "@", ".", "-", " ", "+", "+1", "1", "255", "4111111111111111", "1.2.3.4", "é", "%", "(", ")", "٣", "0000000001"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert [tuple(s) for s in pattern_spans(text)] == plain_spans(text), text


def test_long_runs_take_linear_time():
    for unit in ("1", "a", "1.", "+1 ", "a@", "1 ", "(1", "at ", "a.b@c "):
        find_spans(unit * (300_000 // len(unit)), fitted_judge())


@pytest.mark.parametrize("text,count", [
    ("please call me: (555) 123-4567 today", 1), ("mail jane (at) example (dot) org now", 1),
    ("version 2024-01-02 12 was out", 0), ("they met at noon.then left", 0), ("order 1234 5678 9012 shipped", 0),
])
def test_looser_forms_and_look_alikes(text, count):
    base, spans = find_spans(text, fitted_judge())
    assert (len(base), len(spans)) == (0, count)


@pytest.mark.parametrize("text,found", [
    ("unter +1 (826) 555-4081 190.137.223.204 zu", ["190.137.223.204", "+1 (826) 555-4081"]),
    ("call (555) 123-4567 / (555) 987-6543 now", ["(555) 123-4567", "(555) 987-6543"]),
    ("paid with 4111 1111 1111 1111 12/27 today", ["4111 1111 1111 1111"]),
    ("numbers 7536784127813050 4845168114407329 here", ["7536784127813050", "4845168114407329"]),
    ("host 10[.]0[.]0[.]1 is up", ["10[.]0[.]0[.]1"]),
    ("values 12 455 2341 23 4444 1212 33 and 12.5 33.14 0.44 17.2", []),
])
def test_numbers_side_by_side_are_told_apart(text, found):
    assert [text[s.start : s.end] for s in find_spans(text, fitted_judge())[1]] == found


def test_spans_and_redaction_on_rows(spark):
    rows = [(1, "é x@y.org, 10.0.0.1"), (2, None), (3, ""), (None, "+49 (30) 1234567"), (1, "é x@y.org, 10.0.0.1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("clashing name"))
    got = with_personal_data(frame).collect()
    assert [[tuple(s) for s in r.spans] for r in got] == [[("email", 2, 9), ("ip", 11, 19)], [], [], [("phone", 0, 16)], [("email", 2, 9), ("ip", 11, 19)]]
    assert [r.text for r in redact(frame).collect()] == ["é [EMAIL], [IP]", None, "", "[PHONE]", "é [EMAIL], [IP]"]
    assert with_personal_data(frame.limit(0)).count() == 0
    assert redact_spans("abc", []) == "abc"
