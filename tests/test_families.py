"""Product families and price gaps against an all-pairs version of the rule."""

import os
import random
import re

import pytest

from shelfscope import config, workspace
from shelfscope.operators import families
from shelfscope.sources.tables import read_table
from tests.test_scoring import products


def all_pairs(titles):
    """The smallest id linked to each id, by comparing all titles."""
    words = {i: set(re.findall(r"[^\W_]+", (t or "").lower())) - set(config.STOP_WORDS) for i, t in titles.items()}
    root = {i: i for i in titles}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(titles)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if words[a] and 5 * len(words[a] & words[b]) >= 4 * len(words[a] | words[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in titles}


def found(spark, catalog):
    rows = families.product_families(spark, catalog, workspace.new_run_dir(spark, "test_families")).collect()
    return {r.product_id: r.family_id for r in rows}


def test_titles_of_all_lengths(spark):
    rng = random.Random(8)
    titles = {1: "Mini Oak Desk Lamp", 2: "NEW desk lamp, mini oak - black", 3: "Mini Pine Desk Lamp", 4: "the", 5: "", 6: "The!", 7: None}
    pool = [f"w{i}" for i in range(60)] + ["茶碗", "café"]
    while len(titles) < 500:
        words = rng.sample(pool, rng.choice([1, 3, 4, 5, 6, 9, 10, 12, 14, 15, 16, 20, 30]))
        for _ in range(rng.randint(1, 4)):  # like titles, a few words apart
            changed = [w for w in words if rng.random() > 0.07] + rng.sample(pool, rng.choice([0, 0, 1, 2]))
            rng.shuffle(changed)
            titles[len(titles) + 1] = " ".join(changed)
    catalog = products(spark, [(i, "eBay", 1, None, None, t, None) for i, t in titles.items()])
    assert found(spark, catalog) == all_pairs(titles)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_families_of_samples(spark, data_root, sample):
    catalog = read_table(spark, os.path.join(data_root, sample), "products").dropDuplicates(["id"]).cache()
    titles = {r.id: r.title for r in catalog.select("id", "title").collect()}
    assert found(spark, catalog) == all_pairs(titles)


def test_price_gaps(spark):
    catalog = products(spark, [(1, "eBay", 10, None, None, "Oak Lamp", None), (2, "EBAY", 8, None, None, "oak lamp", None),
                               (3, "Etsy", 12, None, None, "Lamp (oak)", None), (4, "Amazon", 12, None, None, "lamp oak", None),
                               (5, "Etsy", 0, None, None, "oak lamp", None), (6, "eBay", 5, None, None, "Cup", None),
                               (7, "Etsy", 5, None, None, "cup", None), (8, "Etsy", 9, None, None, "Vase", None)])
    rows = families.price_gaps(catalog, families.product_families(spark, catalog, workspace.new_run_dir(spark, "test_gaps"))).collect()
    assert [tuple(map(str, r)) for r in rows] == [("1", "USD", "ebay", "8.00", "amazon", "12.00", "4.00")]


def test_no_products(spark):
    catalog = products(spark, [(1, "eBay", 10, None, None, "x", None)]).where("false")
    assert found(spark, catalog) == {}


def test_no_join_sends_a_table_whole(spark):
    titles = ["Oak Lamp", "lamp oak", " ".join(f"w{k}" for k in range(20)), " ".join(f"w{k}" for k in range(1, 20))]
    catalog = products(spark, [(i, "eBay", 10 + i, None, None, t, None) for i, t in enumerate(titles)])
    work = workspace.new_run_dir(spark, "test_joins")
    found = families.product_families(spark, catalog, work)
    sets = spark.read.parquet(workspace.sub(work, "sets"))
    for frame in (found, families.price_gaps(catalog, found), families.core_links(sets), families.long_links(sets)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
