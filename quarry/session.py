"""Spark session settings and the shared scratch folder of a job.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system on a real cluster), never in a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these jobs at any scale: adaptive execution
# re-plans joins from measured sizes, coalesces small shuffle partitions and
# splits skewed ones (very common words, the crawler user).
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def build_session(app_name: str = "quarry", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the adaptive settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**ADAPTIVE_SETTINGS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``."""
    return os.path.join(checkpoint_root(spark), "quarry", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` from a copy written to the new ``folder``, whose size tells Spark how to join it."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
