"""Repeats, near duplicates, benchmark overlaps and source mixing, each against a brute-force statement of itself."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfscope import workspace
from shelfscope.llm import decontaminate, ngram_join, repeats, source_mix

SCHEMA = "doc_id long, text string, source string, lang string, row int, size string"


def documents(spark, texts, ids=None):
    """Made-up documents; the last two columns clash with names that operators use inside."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "ab"[k % 2] if k % 5 else None, None, 7, "x") for k, (i, t) in enumerate(zip(ids, texts))], SCHEMA)


def work(spark):
    return workspace.new_run_dir(spark, "test")


def words(rng, n, pool=5000):
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


def test_repeated_strings_are_removed(spark):
    rng = random.Random(1)

    def junk(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    shared = [junk(250), junk(199), junk(200), junk(400)]
    texts = ["", None, "x" * 150, "x" * 500, "ab" * 300]
    texts += [junk(rng.randint(0, 90)) + rng.choice(shared)[rng.randint(0, 40):] + junk(rng.randint(0, 300)) + rng.choice(shared)
              for _ in range(40)]
    texts += texts[5:7]
    raw = [(t or "").encode() for t in texts]
    times = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    got = {r.doc_id: r for r in repeats.digests(repeats.remove_repeats(spark, documents(spark, texts), work(spark))).collect()}
    assert len(got) == len(texts)
    for i, b in enumerate(raw):
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if times[b[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(got[i]) == (i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_long_text_is_searched_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 300)
    rng = random.Random(2)
    part = "".join(rng.choice("abcdef") for _ in range(700))
    text = part + "".join(rng.choice("ghijk") for _ in range(3000)) + part
    row = repeats.remove_repeats(spark, documents(spark, [text]), work(spark)).first()
    assert (row.n_removed, row.n_spans) == (1400, 2)


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = ["", None, "!!", "one two", "One, two", "one two three four five"]
    for _ in range(12):
        base = words(rng, rng.randint(20, 120)).split()
        for _ in range(rng.randint(1, 6)):
            new = list(base)
            for _ in range(rng.randint(0, 4)):
                new[rng.randrange(len(new))] = "changed"
            texts.append(" ".join(new))
    sets = []
    for t in texts:
        w = re.findall(r"\w+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    linked = {i: {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) / len(a | b) >= 0.8} for i, a in enumerate(sets)}
    classes = {}
    for i in linked:
        todo, seen = [i], {i}
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        classes[i] = min(seen)
    got = {r.doc_id: (r.class_id, r.links) for r in ngram_join.ngram_join(spark, documents(spark, texts), work(spark)).collect()}
    assert got == {i: (classes[i], len(linked[i])) for i in linked}
    kept = ngram_join.first_of_each_class(spark, documents(spark, texts), work(spark))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert {r.doc_id for r in kept.collect()} == set(classes.values())


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    rng = random.Random(4)
    base = words(rng, 300).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 12)]
    rows = ngram_join.ngram_join(spark, documents(spark, texts), work(spark)).collect()
    assert {(r.class_id, r.links) for r in rows} == {(0, len(texts) - 1)}


def test_documents_without_id_take_no_part(spark):
    rows = ngram_join.ngram_join(spark, documents(spark, ["a b c", "a b c", "a b c"], [None, 5, 6]), work(spark)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.links) for r in rows) == [(0, 0, 0), (5, 5, 1), (6, 5, 1)]


def test_changed_benchmark_passages_are_found(spark):
    rng = random.Random(5)
    items = [words(rng, 30) for _ in range(6)] + ["short item of seven words only here", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    hits, texts = {}, []
    for n in range(60):
        text = words(rng, 80).split()
        if n % 2:
            item, at = n % 6, rng.randrange(17)
            copy = items[item].split()[at:at + 13]
            for spot in rng.sample(range(13), 2):
                copy[spot] = "changed"
            text[40:40] = copy
            hits[n] = item
        texts.append(" ".join(text).upper())
    texts += ["so: Short item of seven words only here.", "short item of seven other words here", "", None]
    hits[60] = 6
    found = decontaminate.overlaps(spark, documents(spark, texts), benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == hits
    assert all(39 < r.first_word <= r.last_word < 53 for r in found if r.doc_id < 60)
    left = decontaminate.without_overlaps(spark, documents(spark, texts), benchmark)
    assert {r.doc_id for r in left.collect()} == set(range(64)) - set(hits)


def test_short_items_with_a_changed_word(spark):
    rng = random.Random(12)
    items = {n: words(rng, n) for n in (6, 7, 8, 10, 12)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts, hits = [], set()
    for n, text in items.items():
        for changed in range(-1, n):
            item = [("other" if k == changed else w) for k, w in enumerate(text.split())]
            if changed < 0 or n >= 8:
                hits.add((len(texts), n))
            texts.append(f"{words(rng, 30)} {' '.join(item)} {words(rng, 30)}")
        texts.append(f"{words(rng, 30)} {' '.join(text.split()[2:])} {words(rng, 30)}")  # two words short
    found = decontaminate.overlaps(spark, documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == hits


def test_words_of_other_scripts(spark):
    rng = random.Random(8)
    # Made-up texts: random characters of one script each, with its punctuation.
    for first, last, stop in ((0x4E00, 0x9FA5, "。"), (0x3041, 0x3093, "、"), (0x0E01, 0x0E2E, "\u200b")):
        text = "".join(chr(rng.randint(first, last)) + stop * (k % 9 == 8) for k in range(200))
        near = text[:100] + "x" + text[101:]
        other = "".join(chr(rng.randint(first, last)) for _ in range(200))
        docs = documents(spark, [text, near, other])
        rows = ngram_join.ngram_join(spark, docs, work(spark)).collect()
        assert {r.doc_id: (r.class_id, r.links) for r in rows} == {0: (0, 1), 1: (0, 1), 2: (2, 0)}
        benchmark = spark.createDataFrame([(5, text[90:115])], "item_id long, text string")
        assert {r.doc_id for r in decontaminate.overlaps(spark, docs, benchmark).collect()} == {0, 1}


def test_typographic_marks_end_words(spark):
    plain = 'He said "one two" - three four, don\'t stop 5 km_h'
    typeset = "He said “one two” — three four, don’t stop 5\u00a0km_h"
    accents = "Él dijo «mañana» y después calló"
    rows = ngram_join.ngram_join(spark, documents(spark, [plain, typeset, accents, accents.replace("«", '"').replace("»", '"')]), work(spark))
    assert {r.doc_id: r.class_id for r in rows.collect()} == {0: 0, 1: 0, 2: 2, 3: 2}


@pytest.mark.parametrize("empty", [False, True])
def test_mix_reaches_its_targets(spark, empty):
    rng = random.Random(6)
    texts = [words(rng, rng.randint(0, 60)) or None for _ in range(900)]
    docs = documents(spark, texts).where(F.lit(not empty))
    rows = source_mix.mix_sources(spark, docs, work(spark)).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == (0 if empty else 900)
    if empty:
        return
    total = sum(r["size"] for r in rows)
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        # 5/8 of all words is less than three times the source here, so no target is cut.
        assert own[0].target == pytest.approx(total * weight / 8)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30
        assert all(r.taken <= 3 * r["size"] for r in own)
    taken = Counter(r.doc_id for r in source_mix.mixed_documents(spark, docs.repartition(3), work(spark)).collect())
    assert all(taken[r.doc_id] * r["size"] == r.taken for r in rows)


def test_targets_stop_at_three_times_the_source(spark):
    docs = spark.createDataFrame([(1, "a " * 10, "a"), (2, "b " * 990, "b")], "doc_id long, text string, source string")
    sizes = source_mix.sized(docs)
    rows = {r.source: r.target for r in source_mix.source_targets(spark, sizes, work(spark)).collect()}
    assert rows == {"a": 30, "b": 970}
