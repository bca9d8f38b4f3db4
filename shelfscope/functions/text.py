"""Text parsing as column expressions: prices, sold counts, ratings, key terms and model replies.

All of these run inside the JVM (regular expressions and array functions), so
they stay within whole-stage code generation where Spark allows it and never
ship rows to Python.

Word and space classes are spelled out rather than written ``\\b``, ``\\s`` or
``\\d`` so that they mean the same on every JVM: a *word character* is a
letter, digit or underscore of any script, and *white space* is any Unicode
space or control-space character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope import config

# White space as Unicode defines it, for use inside a character class.
WS = r"\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}"
# A letter, digit or underscore of any script, for use inside a character class.
WORD = r"\p{L}\p{N}_"
# A word boundary: a word character on exactly one side.
BOUNDARY = rf"(?:(?<=[{WORD}])(?![{WORD}])|(?<![{WORD}])(?=[{WORD}]))"
# A number in a model reply: digits with an optional fraction.
NUMBER = r"([0-9]+(?:\.[0-9]+)?)"

# Score patterns for trend and demand replies, tried in order.
SCORE_PATTERNS = [
    rf"score[:{WS}]+{NUMBER}",
    rf"{NUMBER}[/{WS}]*(?:out of |/)?[{WS}]*10",
    rf"rating[:{WS}]+{NUMBER}",
]
# Commercial-value patterns for keyword replies, tried in order.
COMMERCIAL_VALUE_PATTERNS = [
    rf"commercial value[:{WS}]+{NUMBER}",
    rf"value[:{WS}]+{NUMBER}",
    rf"{NUMBER}[/{WS}]*(?:out of |/)?[{WS}]*10",
]
# A key term: a maximal run of three or more ASCII letters with no word character beside it.
KEY_TERM = rf"(?<![{WORD}])[a-z]{{3,}}(?![{WORD}])"
# A keyword phrase in a keyword reply: 2-30 letters or spaces between word boundaries.
KEYWORD_PHRASE = rf"{BOUNDARY}[a-zA-Z{WS}]{{2,30}}{BOUNDARY}"


def _lit_regex(pattern: str) -> Column:
    return F.lit(pattern)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col, rf"^[{WS}]+|[{WS}]+$", "")


def parse_price(text: Column) -> Column:
    """First number of a price text after removing commas, as a double; 0 when there is none.

    ``$1,299.99`` gives 1299.99, ``$10.00 to $20.00`` gives 10, ``EUR 12,50``
    gives 1250 and ``Free`` gives 0.
    """
    digits = F.regexp_extract(F.replace(text, F.lit(","), F.lit("")), r"[0-9]+(?:\.[0-9]+)?", 0)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("double"), F.lit(0.0))


def parse_sales_count(text: Column) -> Column:
    """Digits directly before optional space and ``sold`` (any case), as an int; 0 otherwise.

    Commas are kept, so ``1,234 sold`` reads as 234.
    """
    digits = F.regexp_extract(F.lower(text), rf"([0-9]+)[{WS}]*sold", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(0))


def parse_rating(label: Column) -> Column:
    """First space-separated token of a rating label as a plain decimal number, else NULL."""
    token = F.regexp_extract(label, rf"^[{WS}]*([^{WS}]+)", 1)
    plain = token.rlike(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")
    return F.when(plain, token.try_cast("double"))


def key_terms(title: Column) -> Column:
    """First five words of the lower-cased title that are three or more ASCII letters and not stop words.

    Repeats are kept. ``usb3``, ``4k`` and the ``caf`` of ``café`` are not words.
    """
    words = F.regexp_extract_all(F.lower(title), _lit_regex(KEY_TERM), 0)
    stops = F.array(*[F.lit(w) for w in config.STOP_WORDS])
    kept = F.filter(words, lambda w: ~F.array_contains(stops, w))
    return F.coalesce(F.slice(kept, 1, config.MAX_KEY_TERMS), F.array().cast("array<string>"))


def first_pattern_match(text: Column, patterns: list[str]) -> Column:
    """Digits captured by the first pattern that matches anywhere in ``text`` (lower-cased), at its leftmost match."""
    lowered = F.lower(text)
    expr = None
    for pattern in patterns:
        hit = F.regexp_extract(lowered, pattern, 1)
        matched = lowered.rlike(pattern)
        expr = F.when(matched, hit) if expr is None else expr.when(matched, hit)
    return expr


def _first_pattern_number(text: Column, patterns: list[str]) -> Column:
    return first_pattern_match(text, patterns).try_cast("double")


def extract_score(text: Column, default: float = config.DEFAULT_REPLY_SCORE) -> Column:
    """Score in a trend or demand reply by ordered patterns, clamped to 1-10; ``default`` when none matches."""
    value = _first_pattern_number(text, SCORE_PATTERNS)
    return F.when(value.isNull(), F.lit(default)).otherwise(F.least(F.lit(10.0), F.greatest(F.lit(1.0), value)))


def has_score(text: Column) -> Column:
    """Whether :func:`extract_score` finds a score, so that its default is not used."""
    return _first_pattern_number(text, SCORE_PATTERNS).isNotNull()


def extract_commercial_value(text: Column, default: float = config.DEFAULT_REPLY_SCORE) -> Column:
    """Commercial value in a keyword reply by ordered patterns, not clamped; ``default`` when none matches."""
    return F.coalesce(_first_pattern_number(text, COMMERCIAL_VALUE_PATTERNS), F.lit(default))


def extract_keywords(text: Column, marker: str, limit: int = 5) -> Column:
    """First ``limit`` keyword phrases after the first line holding ``marker``.

    The reply is lower-cased and split on newlines. Lines holding the marker
    are skipped, as are blank lines; capture runs on into later sections.
    """
    lines = F.split(F.lower(text), "\n", -1)
    start = F.array_position(F.transform(lines, lambda line: F.instr(line, marker) > 0), F.lit(True))
    later = F.slice(lines, (start + 1).cast("int"), F.greatest(F.size(lines) - start, F.lit(0)).cast("int"))
    kept = F.filter(later, lambda line: (F.instr(line, marker) == 0) & (strip_ws(line) != ""))
    phrases = F.flatten(F.transform(kept, lambda line: F.regexp_extract_all(line, _lit_regex(KEYWORD_PHRASE), 0)))
    stripped = F.filter(F.transform(phrases, strip_ws), lambda w: F.length(w) > 2)
    return F.when(start > 0, F.slice(stripped, 1, limit)).otherwise(F.array().cast("array<string>"))
