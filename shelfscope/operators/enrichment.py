"""Language-model enrichment as a distributed, cached batch job.

The model is a function the caller supplies: ``fn(system, prompt, options) ->
str`` (raise to report a failure). Prompts are de-duplicated by hash, prompts
with a stored successful reply are never sent again, and every new reply is
written to the reply store before anything reads it, so a recomputed stage
never calls the model twice for the same stored prompt. The number of tasks
and of open calls per task bound how many requests the model gets at a time.
"""

from __future__ import annotations

import datetime as dt
import inspect
import time
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import config, schemas, workspace
from shelfscope.functions import prompts as P

ModelFn = Callable[[str, str, dict], str]


def build_prompts(products: DataFrame, signals: DataFrame | None = None,
                  tasks: list[str] | None = None, options: dict = config.MODEL_OPTIONS) -> DataFrame:
    """One prompt row per product and task: ``product_id, task, system, prompt, prompt_hash``.

    ``signals`` (``id, trend_score, competition_level, profit_potential,
    market_demand``) feeds the recommendation prompt; without it those fields
    read as unknown.
    """
    rows = products
    if signals is not None:
        rows = rows.join(signals.withColumnRenamed("id", "_sid"), rows["id"] == F.col("_sid"), "left").drop("_sid")
    else:
        for c in ("trend_score", "competition_level", "profit_potential", "market_demand"):
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    out = None
    for task in tasks or config.MODEL_TASKS:
        system = F.lit(P.SYSTEM[task])
        prompt = P.prompt(task)
        df = rows.select(F.col("id").alias("product_id"), F.lit(task).alias("task"), system.alias("system"),
                         prompt.alias("prompt"))
        out = df if out is None else out.unionByName(df)
    return out.withColumn("prompt_hash", P.prompt_hash(F.col("task"), F.col("system"), F.col("prompt"), options))


def successful(replies: DataFrame) -> DataFrame:
    """Replies that count as answered: a response and no error (error text in the response still counts)."""
    return replies.where(F.col("response").isNotNull() & F.col("error").isNull())


def pending_prompts(products: DataFrame, replies: DataFrame, tasks: list[str] | None = None) -> DataFrame:
    """Per product and task without a successful stored reply: the number of failed attempts so far."""
    task_list = tasks or config.MODEL_TASKS
    pairs = products.select(F.col("id").alias("product_id"),
                            F.explode(F.array(*[F.lit(t) for t in task_list])).alias("task"))
    stats = replies.groupBy("product_id", "task").agg(
        F.count_if(F.col("response").isNotNull() & F.col("error").isNull()).alias("ok"),
        F.count_if(F.col("error").isNotNull()).alias("failed_attempts"))
    joined = pairs.join(stats, ["product_id", "task"], "left")
    return joined.where(F.coalesce(F.col("ok"), F.lit(0)) == 0).select(
        "product_id", "task", F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("bigint").alias("failed_attempts"))


def _call_model(fn: ModelFn, options: dict, model_name: str,
                in_flight: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def call(system: str, prompt: str) -> tuple[str | None, str | None, pd.Timestamp]:
        response = error = None
        try:
            response = fn(system, prompt, dict(options))
        except Exception as exc:  # a failed call is stored as an error, never as advice
            error = f"{type(exc).__name__}: {exc}"
        return response, error, pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                replies = pd.DataFrame(pool.map(call, batch["system"], batch["prompt"]),
                                       columns=["response", "error", "answered_at"], index=batch.index)
                yield batch[["prompt_hash", "product_id", "task"]].assign(model=model_name).join(replies)
    return run


def _ship(fn) -> None:
    """Send the caller's function to the workers by value unless it lives in an installed package."""
    module = inspect.getmodule(fn)
    if module is not None and module.__name__ not in ("__main__",) and not module.__name__.startswith(("pyspark", "builtins")):
        try:
            cloudpickle.register_pickle_by_value(module)
        except (ValueError, TypeError):
            pass


def batch_generate(spark: SparkSession, prompts: DataFrame, fn: ModelFn, store_path: str,
                   options: dict = config.MODEL_OPTIONS, parallelism: int | None = None,
                   in_flight: int = config.CALLS_IN_FLIGHT, per_task: int = config.CALLS_PER_TASK) -> DataFrame:
    """Replies for every prompt row, calling ``fn`` once per distinct prompt without a stored success.

    The reply store at ``store_path`` (the ``responses`` layout) gets one row
    for every product and task that a reply answers, so products that share a
    prompt are all served by one call. The result is every prompt row joined to
    its newest stored reply: ``product_id, task, prompt_hash, response, error,
    answered_at``.

    ``parallelism`` tasks (default: the shuffle partitions) call the model at a time, each with up to ``in_flight``
    calls open, so ``fn`` must be safe to call from several threads. Prompts go out in portions of at most about
    ``per_task`` a task, and each portion's replies are stored before the next one starts. A lost task repeats its
    share of one portion, and a run that broke off goes on from its last one. The prompts are written down by portion
    first, so a portion reads its own prompts only, and neither the others nor the store. After one that took less than
    ``config.SHORT_PORTION_SECONDS`` the next is twice as large, so that a fast model need not wait for the storing.
    """
    n = parallelism or int(spark.conf.get("spark.sql.shuffle.partitions"))
    _ship(fn)
    run = workspace.new_run_dir(spark, "replies")
    prompts = workspace.materialize(spark, prompts.select("prompt_hash", "product_id", "task", "system", "prompt"),
                                    workspace.sub(run, "prompts"))
    answered = successful(_stored_replies(spark, store_path)).select("prompt_hash")
    waiting = prompts.select("prompt_hash").distinct().join(answered.hint("merge"), "prompt_hash", "left_anti").count()
    if waiting:
        _call_in_portions(spark, prompts, fn, store_path, options, n, in_flight, -(-waiting // (n * per_task)), run)
    _serve_others(spark, prompts, store_path, run)
    best = _newest(_stored_replies(spark, store_path), ["response", "error"])
    return prompts.select("product_id", "task", "prompt_hash").join(best.hint("merge"), "prompt_hash", "left").select(
        "product_id", "task", "prompt_hash", F.col("r.response").alias("response"), F.col("r.error").alias("error"),
        F.col("r.answered_at").alias("answered_at"))


def _stored_replies(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(schemas.RESPONSES).parquet(store_path) if workspace.exists(spark, store_path) else \
        spark.createDataFrame([], schemas.RESPONSES)


def _newest(replies: DataFrame, columns: list[str]) -> DataFrame:
    """Per prompt its newest reply ``r``, a successful one if there is any."""
    ok = F.col("response").isNotNull() & F.col("error").isNull()
    return replies.groupBy("prompt_hash").agg(F.max(F.struct(ok.alias("ok"), "answered_at", *columns)).alias("r"))


def _call_in_portions(spark: SparkSession, prompts: DataFrame, fn: ModelFn, store_path: str, options: dict, tasks: int,
                      in_flight: int, portions: int, run: str) -> None:
    """Call the model once for each distinct prompt that the store lacks; the reply is stored for one of its products."""
    answered = successful(_stored_replies(spark, store_path)).select("prompt_hash")
    todo = (prompts.dropDuplicates(["prompt_hash"]).join(answered.hint("merge"), "prompt_hash", "left_anti")
            .withColumn("portion", F.pmod(F.xxhash64("prompt_hash"), F.lit(portions))))
    path = workspace.sub(run, "called")
    todo.repartition("portion").write.partitionBy("portion").parquet(path)
    parts = [part for k in range(portions) if workspace.exists(spark, part := workspace.sub(path, f"portion={k}"))]
    at_once = 1
    while parts:
        started = time.monotonic()
        called = (spark.read.schema(prompts.schema).parquet(*parts[:at_once]).repartition(tasks, "prompt_hash")
                  .mapInPandas(_call_model(fn, options, str(options.get("model", "")), in_flight), schemas.RESPONSES))
        # Few files, however many tasks.
        called.hint("rebalance").write.mode("append").parquet(store_path)
        parts = parts[at_once:]
        if time.monotonic() - started < config.SHORT_PORTION_SECONDS:
            at_once *= 2


def _serve_others(spark: SparkSession, prompts: DataFrame, store_path: str, run: str) -> None:
    """Store the replies to ``prompts`` for every further product and task that asked the same."""
    stored, key = _stored_replies(spark, store_path), ["prompt_hash", "product_id", "task"]
    served = successful(stored).select(*key)
    if workspace.exists(spark, workspace.sub(run, "called")):
        served = served.unionByName(spark.read.schema(prompts.schema).parquet(workspace.sub(run, "called")).select(*key))
    asked = prompts.select(*key).distinct().alias("asked")
    same = [F.col(f"asked.{c}").eqNullSafe(F.col(f"served.{c}")) for c in key]
    others = asked.join(served.alias("served").hint("merge"), same, "left_anti")
    fresh = others.join(_newest(stored, ["model", "response", "error"]).hint("merge"), "prompt_hash").select(
        "prompt_hash", "product_id", "task", "r.*")
    fresh = workspace.materialize(spark, fresh.select(*[f.name for f in schemas.RESPONSES]), workspace.sub(run, "fresh"))
    fresh.write.mode("append").parquet(store_path)


def enrich_products(spark: SparkSession, products: DataFrame, replies: DataFrame, fn: ModelFn, store_path: str,
                    signals: DataFrame | None = None, options: dict = config.MODEL_OPTIONS,
                    tasks: list[str] | None = None) -> DataFrame:
    """Send every product's pending prompts for ``tasks`` (default all four) to the model, caching by prompt hash.

    ``replies`` are the replies already stored (any layout with
    ``product_id, task, response, error``); only product and task pairs
    without a successful one are sent. Returns the replies per product and task.
    """
    due = pending_prompts(products, replies, tasks).select("product_id", "task")
    prompt_rows = build_prompts(products, signals, tasks, options).join(due, ["product_id", "task"], "left_semi")
    return batch_generate(spark, prompt_rows, fn, store_path, options)
