"""Text parsing columns: hand-worked boundary cases, and agreement with plain-Python statements of each rule
on generated strings (mixed case, digits, punctuation, accents, full-width letters, odd white space)."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.functions import text

STOP = {"the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of", "with", "by", "new", "used"}


def col_values(spark, values, fn, ddl="t string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


# Plain-Python statements of the rules.
def py_price(s):
    m = re.search(r"[0-9]+\.?[0-9]*", s.replace(",", ""))
    return float(m.group()) if m else 0.0


def py_sold(s):
    m = re.search(r"([0-9]+)\s*sold", s.lower())
    return int(m.group(1)) if m else 0


def py_terms(title):
    words = re.findall(r"\b[a-zA-Z]{3,}\b", title.lower())
    return [w for w in words if w not in STOP][:5]


def _first(patterns, s):
    low = s.lower()
    for p in patterns:
        m = re.search(p, low)
        if m:
            return float(m.group(1))
    return None


N = r"([0-9]+(?:\.[0-9]+)?)"
PY_SCORE = [rf"score[:\s]+{N}", rf"{N}[/\s]*(?:out of |/)?\s*10", rf"rating[:\s]+{N}"]
PY_VALUE = [rf"commercial value[:\s]+{N}", rf"value[:\s]+{N}", rf"{N}[/\s]*(?:out of |/)?\s*10"]


def py_score(s):
    v = _first(PY_SCORE, s)
    return 5.0 if v is None else min(10.0, max(1.0, v))


def py_value(s):
    v = _first(PY_VALUE, s)
    return 5.0 if v is None else v


def py_keywords(response, marker):
    out, capture = [], False
    for line in response.lower().split("\n"):
        if marker in line:
            capture = True
            continue
        if capture and line.strip():
            out.extend(w.strip() for w in re.findall(r"\b[a-zA-Z\s]{2,30}\b", line) if len(w.strip()) > 2)
    return out[:5]


def test_price_cases(spark):
    assert col_values(spark, ["$1,299.99", "$10.00 to $20.00", "EUR 12,50", "$.99", "Free"], text.parse_price) == \
        [1299.99, 10.0, 1250.0, 99.0, 0.0]


def test_sold_cases(spark):
    assert col_values(spark, ["37 sold", "12SOLD", "1,234 sold", "100+ sold", ""], text.parse_sales_count) == \
        [37, 12, 234, 0, 0]


def test_rating_cases(spark):
    assert col_values(spark, ["4.8 out of 5 stars", "Rated 4.8", "", None, "  -3.5 stars"], text.parse_rating) == \
        [4.8, None, None, None, -3.5]


def test_key_terms_cases(spark):
    got = col_values(spark, ["New Wireless Headphones for the Gym, USB3 4K", "red red mug", "café mug", "TV 4K", None],
                     text.key_terms)
    assert got == [["wireless", "headphones", "gym"], ["red", "red", "mug"], ["mug"], [], []]


def test_score_cases(spark):
    cases = {"Score: 7": 7, "say 8.5/10": 8.5, "6 out of 10": 6, "Rating: 4": 4, "score 42": 10, "score: 0": 1,
             "Rating: 3, or 9/10": 9, "": 5, "Trend score (1-10): 8": 5, "popular since 2010": 10}
    assert col_values(spark, list(cases), text.extract_score) == [float(v) for v in cases.values()]


def test_commercial_value_cases(spark):
    cases = {"Commercial value: 42": 42, "value 3, commercial value: 8": 8, "7/10": 7, "Score: 9": 5}
    assert col_values(spark, list(cases), text.extract_commercial_value) == [float(v) for v in cases.values()]


@pytest.mark.parametrize("marker,expected", [
    ("primary", ["wireless earbuds", "bluetooth", "secondary keywords", "sport audio", "long"]),
    ("secondary", ["sport audio", "long", "tail", "best earbuds for running"]),
    ("long-tail", ["best earbuds for running"]),
])
def test_keyword_sections(spark, marker, expected):
    reply = ("Primary keywords:\nwireless earbuds, bluetooth\nSecondary keywords:\nsport audio\nLong-tail:\n"
             "best earbuds for running")
    assert col_values(spark, [reply], lambda c: text.extract_keywords(c, marker)) == [expected]


ALPHABET = st.sampled_from(list("abcSOLDsold rating score value out of/:.,+-\t\n10 23 5é_Ｗ4kK") + ["café", "usb3",
                                                                                             "the ", "new ", " "])
TEXTS = st.lists(ALPHABET, min_size=0, max_size=40).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=25))
def test_rules_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(
        text.parse_price(F.col("t")), text.parse_sales_count(F.col("t")), text.key_terms(F.col("t")),
        text.extract_score(F.col("t")), text.extract_commercial_value(F.col("t")),
        text.extract_keywords(F.col("t"), "value")).collect()
    for v, r in zip(values, rows):
        assert r[0] == pytest.approx(py_price(v)), v
        assert r[1] == py_sold(v), v
        assert r[2] == py_terms(v), v
        assert r[3] == pytest.approx(py_score(v)), v
        assert r[4] == pytest.approx(py_value(v)), v
        assert r[5] == py_keywords(v, "value"), v
