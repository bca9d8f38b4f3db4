"""Cached model calls: each distinct prompt is sent once, stored successes are never re-sent, failures are stored
as errors and retried on the next run."""

import time

import pytest
from pyspark.sql import functions as F

from shelfscope import schemas, workspace
from shelfscope.functions import text
from shelfscope.operators import enrichment, replies
from shelfscope.sources.tables import read_table
from tests.test_scoring import products


def fake_model(system, prompt, options):
    """A made-up model for the test: fails on prompts mentioning 'fail', else answers with a score."""
    if "fail" in prompt:
        raise RuntimeError("made-up outage")
    return f"Score: {len(prompt) % 9 + 1}"


def test_batch_generate_caches(spark):
    p = products(spark, [(1, "eBay", 10, 5, 1, "Mug", "Kitchen"), (2, "Etsy", 20, None, None, "fail cup", "Kitchen")])
    prompts = enrichment.build_prompts(p)
    doubled = prompts.unionByName(prompts)
    store = workspace.sub(workspace.new_run_dir(spark, "test_enrich"), "responses")
    out = enrichment.batch_generate(spark, doubled, fake_model, store)
    rows = out.collect()
    assert len(rows) == 16
    stored = spark.read.schema(schemas.RESPONSES).parquet(store)
    assert stored.count() == 8
    failed = [r for r in rows if r.error is not None]
    assert failed and all(r.product_id == 2 and r.response is None for r in failed)
    enrichment.batch_generate(spark, prompts, fake_model, store)
    again = spark.read.schema(schemas.RESPONSES).parquet(store)
    assert again.count() == 8 + len({r.prompt_hash for r in failed})


def test_pending_prompts_counts_failures(spark, sf_small):
    p = read_table(spark, sf_small, "products")
    r = read_table(spark, sf_small, "responses")
    pending = {(x.product_id, x.task): x.failed_attempts for x in enrichment.pending_prompts(p, r).collect()}
    ok = {(x.product_id, x.task) for x in r.where("response IS NOT NULL AND error IS NULL").collect()}
    ids = [x.id for x in p.collect()]
    for pid in ids:
        for task in ("trend", "demand", "recommendation", "keywords"):
            assert ((pid, task) in pending) == ((pid, task) not in ok)


def test_prompts_carry_inputs(spark):
    p = products(spark, [(1, "eBay", 10, 5, 1, "Mug", None)])
    rows = {r.task: r for r in enrichment.build_prompts(p).collect()}
    assert set(rows) == {"trend", "demand", "recommendation", "keywords"}
    assert "Mug" in rows["trend"].prompt and "category = unknown" in rows["trend"].prompt
    assert "tags = unknown" in rows["keywords"].prompt and len(rows["trend"].prompt_hash) == 32


def test_products_with_one_prompt_share_one_call(spark):
    same = ("Mug", "Kitchen")
    p = products(spark, [(1, "eBay", 10, 5, 1, *same), (2, "Etsy", 20, 5, 1, *same)])
    prompts = enrichment.build_prompts(p, tasks=["demand"])
    assert prompts.select("prompt_hash").distinct().count() == 1
    store = workspace.sub(workspace.new_run_dir(spark, "test_shared"), "responses")
    enrichment.batch_generate(spark, prompts, fake_model, store)
    stored = spark.read.schema(schemas.RESPONSES).parquet(store)
    rows = stored.collect()
    assert sorted(r.product_id for r in rows) == [1, 2]
    assert len({(r.response, r.answered_at) for r in rows}) == 1
    assert enrichment.pending_prompts(p, stored, ["demand"]).count() == 0


def test_replies_in_the_requested_form_are_parsed(spark):
    # Made-up replies that follow the system texts' instructions.
    reply = "Primary\nclay mug\nSecondary\ntea cup\nLong-tail\nmug for a gift\nCommercial value: 7"
    row = spark.createDataFrame([("Score: 8\nMany shops list it.", reply)], "score string, words string").select(
        text.extract_score(F.col("score")).alias("score"), text.extract_commercial_value(F.col("words")).alias("value"),
        *[text.extract_keywords(F.col("words"), m)[0].alias(m[:4]) for m in ("primary", "secondary", "long-tail")]).first()
    assert (row["prim"], row["seco"], row["long"]) == ("clay mug", "tea cup", "mug for a gift")
    assert float(row.score) == 8 and float(row.value) == 7


def slow_model(system, prompt, options):
    """A made-up model for the test that takes its time; it brings its worker down on prompts about glass."""
    if "glass" in prompt and options["crash"]:
        raise SystemExit("made-up crash")
    time.sleep(0.2)
    return options["reply"]


def test_slow_calls_overlap(spark):
    p = products(spark, [(i, "eBay", 10, 5, 1, f"Mug {i}", "Kitchen") for i in range(100)])
    prompts = enrichment.build_prompts(p, tasks=["trend"])
    store = workspace.sub(workspace.new_run_dir(spark, "test_overlap"), "responses")
    started = time.time()
    options = {"crash": False, "reply": "Score: 5"}
    rows = enrichment.batch_generate(spark, prompts, slow_model, store, options, parallelism=1, in_flight=50).collect()
    assert len(rows) == 100 and all(r.response == "Score: 5" for r in rows)
    answered = spark.read.schema(schemas.RESPONSES).parquet(store).agg(F.max("answered_at"), F.min("answered_at")).first()
    assert (answered[0] - answered[1]).total_seconds() < 5 and time.time() - started < 60


def test_a_broken_run_goes_on_from_its_last_portion(spark):
    p = products(spark, [(i, "eBay", 10, 5, 1, "glass" if i == 7 else f"Mug {i}", "Kitchen") for i in range(24)])
    prompts = enrichment.build_prompts(p, tasks=["trend"])
    store = workspace.sub(workspace.new_run_dir(spark, "test_portions"), "responses")

    def run(crash, reply):
        return enrichment.batch_generate(spark, prompts, slow_model, store, {"crash": crash, "reply": reply}, parallelism=1, per_task=2)
    with pytest.raises(Exception, match="made-up crash|crashed|SystemExit"):
        run(True, "Score: 1")
    before = spark.read.schema(schemas.RESPONSES).parquet(store).count() if workspace.exists(spark, store) else 0
    replies = [r.response for r in run(False, "Score: 2").collect()]
    assert replies.count("Score: 1") == before < 24 and replies.count("Score: 2") == 24 - before


def test_portions_do_not_render_the_prompts_again(spark):
    p = products(spark, [(i, "eBay", 10, 5, 1, f"Mug {i}", "Kitchen") for i in range(12)])
    rendered = spark.sparkContext.accumulator(0)

    def seen(prompt):
        rendered.add(1)
        return prompt
    prompts = enrichment.build_prompts(p, tasks=["trend"]).withColumn("prompt", F.udf(seen, "string")("prompt"))
    store = workspace.sub(workspace.new_run_dir(spark, "test_rendered"), "responses")
    rows = enrichment.batch_generate(spark, prompts, fake_model, store, parallelism=1, per_task=1).collect()
    assert len(rows) == 12 and all(r.response for r in rows) and rendered.value == 12


def test_prompts_without_a_usable_reply_are_queued(spark):
    # Made-up prompts and replies.
    prompts = spark.createDataFrame([(1, "trend", None, f"p{i}", f"h{i}") for i in range(1, 5)] + [(1, "keywords", "", "p5", "h5")],
                                    schemas.PROMPTS)
    answers = [("h1", "no number", None), ("h1", "Score: 7", None), ("h2", "Score: 7", "timeout"), ("h2", "Error: score 5", None),
               ("h3", "no number", None), ("h5", "no number", None), ("h9", "Score: 1", None)]
    responses = spark.createDataFrame([(h, 1, "trend", "m", r, e, None) for h, r, e in answers], schemas.RESPONSES)
    audited = replies.audit_replies(prompts, responses)
    assert {r.prompt_hash: (r.attempts, r.outcome) for r in audited.collect()} == {
        "h1": (2, "usable"), "h2": (2, "failed"), "h3": (1, "unscored"), "h4": (0, "unanswered"), "h5": (1, "usable")}
    assert {r.prompt for r in replies.to_send_again(audited).collect()} == {"p2", "p3", "p4"}
