"""The blocked competitor join equals the naive theta join, on hand-built edge cases and on whole samples."""

import os
import re

import pytest

from shelfscope.operators import competition
from shelfscope.sources.tables import read_table
from tests.test_scoring import products

STOP = {"the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of", "with", "by", "new", "used"}


def naive_pairs(rows):
    """Every (probe, candidate) by the plain rule, over (id, title, category, platform) rows."""
    out = set()
    for pid, title, cat, plat in rows:
        terms = [w for w in re.findall(r"\b[a-zA-Z]{3,}\b", (title or "").lower()) if w not in STOP][:5]
        pc, pp = (cat or "").lower(), (plat or "").lower()
        if not terms and not pc and not pp:
            continue
        rx = re.compile(".*".join(map(re.escape, terms)), re.S) if terms else None
        for cid, ct, cc, cp in rows:
            if terms and not rx.search((ct or "").lower()):
                continue
            if pc and (cc is None or cc.lower() != pc):
                continue
            if pp and (cp is None or cp.lower() == pp):
                continue
            out.add((pid, cid))
    return out


def test_ordered_substring_cases(spark):
    p = products(spark, [(1, "eBay", 1, None, None, "red ring", "jewelry"),
                         (2, "Etsy", 1, None, None, "tired string", "JEWELRY"),
                         (3, "Etsy", 1, None, None, "ring red", "jewelry"),
                         (4, "EBAY", 1, None, None, "red ring", "jewelry"),
                         (5, "Amazon", 1, None, None, "red red ring", None),
                         (6, "Amazon", 1, None, None, "TV 4K", None),
                         (7, "Etsy", 1, None, None, "a red ring", "")])
    pairs = {(r.probe_id, r.candidate_id) for r in competition.similar_products(p).collect()}
    assert (1, 2) in pairs and (1, 3) not in pairs and (1, 4) not in pairs
    rows = [(r.id, r.title, r.category, r.platform) for r in p.collect()]
    assert pairs == naive_pairs(rows)
    counts = {r.id: r.competitor_count for r in competition.competitor_count(p, None).collect()}
    assert counts == {i: sum(1 for a, _ in pairs if a == i) for i in range(1, 8)}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_equals_naive_join_on_samples(spark, data_root, sample):
    p = read_table(spark, os.path.join(data_root, sample), "products")
    rows = [(r.id, r.title, r.category, r.platform) for r in p.select("id", "title", "category", "platform").collect()]
    expected = naive_pairs(rows)
    assert {(r.probe_id, r.candidate_id) for r in competition.similar_products(p).collect()} == expected
    for cap in (None, 5):
        got = {r.id: r.competitor_count for r in competition.competitor_count(p, cap).collect()}
        want = {}
        for a, _ in expected:
            want[a] = want.get(a, 0) + 1
        assert got == {i: min(want.get(i, 0), cap) if cap else want.get(i, 0) for i, *_ in rows}


def test_batch_probes_count_against_whole_catalogue(spark, sf_small):
    p = read_table(spark, sf_small, "products")
    batch = p.orderBy("id").limit(30)
    whole = {r.id: r.competitor_count for r in competition.competitor_count(p).collect()}
    part = {r.id: r.competitor_count for r in competition.competitor_count(p, probes_df=batch).collect()}
    assert part == {i: whole[i] for i in part} and len(part) == 30


def test_plan_has_no_nested_loop_or_python(spark, sf_small):
    p = read_table(spark, sf_small, "products")
    plan = competition.competitor_count(p)._jdf.queryExecution().executedPlan().toString()
    for bad in ("NestedLoopJoin", "CartesianProduct", "EvalPython", "MapInPandas"):
        assert bad not in plan


def test_comparisons_grow_like_true_matches(spark, data_root):
    def sizes(sample):
        catalog = read_table(spark, os.path.join(data_root, sample), "products")
        probes = competition.probes(catalog)
        groups = probes.where("size(terms) > 0").dropDuplicates(["terms_key", "pcat"])
        return (competition.compared_groups(groups, competition.candidate_groups(catalog)).count(),
                competition.matched_groups(catalog, probes).count())
    (few, _), (many, matched) = sizes("sf0.01"), sizes("sf0.1")
    assert many < 20 * few and many < 3 * matched


def test_a_term_with_letters_no_word_has_matches_nothing(spark):
    catalog = products(spark, [(1, "Etsy", 1, None, None, "red ring", None)])
    batch = products(spark, [(2, "eBay", 1, None, None, "red qqqq", None), (3, "eBay", 1, None, None, "ring", None)])
    got = {r.id: r.competitor_count for r in competition.competitor_count(catalog, probes_df=batch).collect()}
    assert got == {2: 0, 3: 1}
