"""Where jobs keep what they write: outputs, quarantines, outboxes and stream checkpoints.

Everything lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so it survives the loss of any executor and is
visible to all of them. Each job run takes a fresh sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A session running in local mode with none set gets a fresh folder of its
    own; on a cluster an unset folder is an error, since a machine-local
    folder is not shared by the executors.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscope-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir (a folder shared by all executors) before running jobs that write")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/shelfscope/{job}/{uuid.uuid4().hex}"


def sub(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting the lineage.

    Used where a result is read several times or must not be recomputed
    (for example model replies), and where a later step must see a stable
    snapshot even if executors are lost.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
