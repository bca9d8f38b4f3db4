"""Conversation repair, likelihood rules and the dataset manifest, each against a plain statement of itself."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope import workspace
from shelfscope.llm import likelihood_rules, merkle, turn_repair
from shelfscope.llm.textbytes import Hasher

TURNS = "conv_id long, turn long, role string, text string, n int, cost string"
DOCS = "doc_id long, text string, source string, lang string, n_chars long, tree int, level string"


def work(spark):
    return workspace.new_run_dir(spark, "test")


def cheapest_by_trial(rows):
    """All edits of a few rows, with up to two turns inserted at each place: the least (cost, letters)."""
    def faults():
        seen = set()
        for _, role, text in rows:
            bare = text.rstrip(" \t\n\v\f\r")
            yield "x" if not bare or (role, text) in seen else "" if bare[-1] in ".!?" else "t"
            seen.add((role, text))
    choices = []
    for (_, role, _), fault in zip(rows, faults()):
        late = int(fault == "t")
        edits = [(3, "D", "")] + ([] if fault == "x" else [(late, "K", role[:1] or "?"), (2 + late, "R", "u"), (2 + late, "R", "a")])
        choices += [INSERTS, edits]
    best = None
    for parts in product(*choices, INSERTS):
        if re.fullmatch("(s?(ua)+)?", "".join(p[2] for p in parts)):
            found = (sum(p[0] for p in parts), "".join(p[1] for p in parts))
            best = min(best or found, found)
    return best


INSERTS = [(0, "", ""), (2, "I", "u"), (2, "I", "a"), (4, "II", "ua"), (4, "II", "au")]


def made_up_conversations(count, seed):
    """Random short conversations, made up for the test."""
    rng = random.Random(seed)
    return {c: [(rng.choice([None, *range(4)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                 rng.choice(["Yes.", "No", "Why? \n", " ", "", "Go!"])) for _ in range(rng.randint(1, 4))] for c in range(count)}


def test_repairs_are_the_cheapest(spark):
    made = made_up_conversations(60, 5)
    rows = [(c, *r, 1, "x") for c, turns in made.items() for r in turns]
    ids = spark.createDataFrame([(c,) for c in [*made, 999]], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.repair_report(spark, spark.createDataFrame(rows, TURNS), ids, work(spark)).collect()}
    assert len(got) == len(made) + 1
    for c, turns in made.items():
        turns = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        assert (got[c].cost, got[c].audit) == cheapest_by_trial(turns), turns
    assert tuple(got[999]) == (999, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repaired_text_and_counts(spark):
    # Made-up turns: a gap at 2, a repeated row, an empty one and one cut off.
    rows = [(7, 0, "system", "Be kind."), (7, 1, "user", "Hello?"), (7, 1, "user", "Hello?"), (7, 3, "user", ""),
            (7, 4, "assistant", "Good d"), (None, None, None, None)]
    rows = spark.createDataFrame([(*r, 0, "") for r in rows], TURNS)
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(spark, rows, rows.select("conv_id"), work(spark)).collect()}
    text = "system:Be kind.\nuser:Hello?\nassistant:Good d"
    assert got[7] == (1, 1, 1, 1, 2, 7, "KKDDK", hashlib.sha256(text.encode()).hexdigest())
    assert got[None] == (0, 1, 0, 0, 0, 3, "D", hashlib.sha256(b"").hexdigest())


def test_long_conversations_are_combined_from_spans(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "SPAN_BITS", 3)
    monkeypatch.setattr(turn_repair, "JOIN_BITS", 2)
    n = 1001
    rows = spark.range(n).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    got = turn_repair.repair_report(spark, rows, rows.select("conv_id"), work(spark)).collect()
    text = "\n".join(f"{('user', 'assistant')[k % 2]}:{k}." for k in range(n)) + "\nassistant:"
    assert len(got) == 1 and (got[0].cost, got[0].audit) == (2, "K" * n + "I")
    assert got[0].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert turn_repair.repair_report(spark, none, none.select("conv_id"), work(spark)).count() == 0


def plain_signs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_signs_of_bad_text(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "\n", "a", "é" * 9, "a\n\na\n a\na", "x\r\nx\r\n", "日本 語 " * 7]
    texts += ["".join(rng.choice(["a", "b ", "é", "\n", "#|", " \t", "ab ba\n"]) for _ in range(rng.randint(0, 120))) for _ in range(150)]
    texts += ["w " * 300_000]
    docs = spark.createDataFrame([(i % 100, t, None, None, 0, 1, "") for i, t in enumerate(texts)], DOCS)
    nobody = spark.createDataFrame([], "doc_id long")
    got = likelihood_rules.judged(docs.coalesce(1), nobody).collect()
    assert len(got) == len(texts)
    for row, text in zip(got, texts[:-1]):
        want = plain_signs(text or "")
        assert tuple(row)[1:6] == want, text
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and row.kept == (not row.base_failed)
    assert tuple(got[-1])[1:6] == (300_000, 300_000, 0, 0, 300_000)
    assert likelihood_rules.judged(docs.where("false"), nobody).count() == 0


def test_text_unlike_the_trusted_is_rejected(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=60)) + "." for _ in range(600)]
    texts += [t.replace(" ", "&& ") for t in texts[:60]]
    docs = spark.createDataFrame([(i, t, None, None, 0, 1, "") for i, t in enumerate(texts)], DOCS)
    rows = likelihood_rules.judged(docs, docs.where("doc_id < 300").select("doc_id")).collect()
    assert all(r.kept == (r.doc_id < 600) for r in rows)


def test_every_trusted_text_counts(spark):
    texts = [f"plain{i} words{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, t, None, None, 0, 1, "") for i, t in enumerate(texts)], DOCS)
    ratio, threshold = likelihood_rules.learn_ratio(docs, docs.where("doc_id < 30").select("doc_id"))
    hasher = Hasher()
    for i, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        hasher.load(data)
        score = likelihood_rules.mean_ratio(ratio, data, np.array([0, len(data)]), hasher)[0]
        assert (score > 0) == (i < 30), text
    # Without its own n-grams, a trusted text here is as unlikely as any other.
    assert threshold < 0


def plain_manifest(rows):
    """Each row's leaf, subtree root, root and siblings, from lists of digests."""
    def h(*parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def tree(nodes):
        below, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
        while len(nodes) > 1:
            for i, leaves in enumerate(below):
                for leaf in leaves:
                    paths[leaf] += nodes[i ^ 1:(i ^ 1) + 1]
            below = [sum(below[i:i + 2], []) for i in range(0, len(nodes), 2)]
            nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        return nodes[0], paths
    leaves = {}
    for row in rows:
        values = [row[k] for k in (0, 2, 3, 4, 1)]
        leaf = h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
        leaves.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, leaf))
    langs = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for *_, leaf in sorted(leaves[lang])]) for lang in langs}
    root, upper = tree([trees[lang][0] for lang in langs])
    return sorted((leaf, trees[lang][0], root, h(*path, *upper[i])) for i, lang in enumerate(langs)
                  for (*_, leaf), path in zip(sorted(leaves[lang]), trees[lang][1]))


@pytest.mark.parametrize("band", [2, 8])
def test_manifest(spark, monkeypatch, band):
    monkeypatch.setattr(merkle, "BAND", band)
    sizes = {"en": 37, "": 1, None: 5, "zh": 16, "Ü": 2, "de": 3}
    rows = [(i if i % 9 else None, f"té{i}" if i % 4 else None, "s" if i % 3 else None, lang, i, 1, "")
            for lang, n in sizes.items() for i in range(n)]
    rows += rows[:2] + [(3, "x" * 300_000, "s", "en", 3, 1, "")]
    docs = spark.createDataFrame(rows, DOCS)
    checked = merkle.verify(merkle.manifest(spark, docs, work(spark)))
    got = merkle.digests(checked).collect()
    assert all(r.verified and r.folded_root == r.root for r in got)
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == plain_manifest(rows)


def test_manifest_finds_changed_rows(spark):
    docs = spark.createDataFrame([(i, f"t{i}", "s", "en", i, 1, "") for i in range(20)], DOCS)
    changed = merkle.leaf_digest(*(F.col(c) + (F.col("doc_id") == 7).cast("int") if c == "n_chars" else F.col(c) for c in merkle.COLUMNS))
    got = merkle.verify(merkle.manifest(spark, docs, work(spark), changed)).collect()
    assert {r.doc_id for r in got if not r.verified} == {7}


def test_empty_and_single_manifests(spark):
    one = spark.createDataFrame([(1, "t", "s", "en", 1, 1, "")], DOCS)
    row = merkle.digests(merkle.verify(merkle.manifest(spark, one, work(spark)))).first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == hashlib.sha256(b"").hexdigest() and row.verified
    assert merkle.digests(merkle.verify(merkle.manifest(spark, one.where("false"), work(spark)))).count() == 0
