"""Continuous catalogue ingest: listing files land in a folder and new keys are appended to the catalogue.

Each micro-batch checks its rows, quarantines the rejected ones and appends
the first arrival of every key the catalogue does not hold yet. Because the
insert anti-joins the catalogue as it is when the batch runs, a batch replayed
after a restart inserts nothing twice. Only the parts of the catalogue that a
batch's keys fall into are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfscope import config, schemas, workspace
from shelfscope.operators import catalog, conform
from shelfscope.plans import ingest
from shelfscope.sources import keyed
from shelfscope.streaming.common import batch_dir, file_stream, run_available


def stream_ingest(spark: SparkSession, landing_dir: str, catalog_path: str, state_dir: str,
                  as_of: dt.datetime = config.DEFAULT_AS_OF) -> None:
    """Process every listing file landed in ``landing_dir`` (in landing order) into the catalogue at ``catalog_path``.

    Start the catalogue with :func:`shelfscope.plans.ingest.create_catalog`.
    ``state_dir`` holds the stream checkpoint and the quarantine. Call again
    after more files land; progress resumes from the checkpoint.
    """
    quarantine = workspace.sub(state_dir, "quarantine")

    def apply(batch: DataFrame, epoch_id: int) -> None:
        checked = workspace.materialize(spark, conform.conform_listings(batch),
                                        batch_dir(workspace.sub(state_dir, "checked"), epoch_id))
        conform.rejected(checked).write.mode("overwrite").parquet(batch_dir(quarantine, epoch_id))
        current, first_id = ingest.stored_keys(spark, catalog_path, checked)
        fresh = catalog.insert_new_products(current, checked, as_of, first_id)
        fresh = workspace.materialize(spark, fresh, batch_dir(workspace.sub(state_dir, "new"), epoch_id))
        keyed.append_with_ids(fresh, catalog_path, ingest.KEY)

    stream = file_stream(spark, landing_dir, schemas.LISTINGS)
    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", workspace.sub(state_dir, "checkpoint")))
    run_available(writer)


def new_products(spark: SparkSession, catalog_path: str, starting: DataFrame) -> DataFrame:
    """The catalogue rows added since ``starting`` (the catalogue the stream began with)."""
    return ingest.read_catalog(spark, catalog_path).join(starting.select("id"), "id", "left_anti")
