"""Result tables of streaming aggregations.

Spark keeps the running totals in the query's own state. After each micro-batch it
hands over the whole result (complete output mode), which is written to a folder named
by the batch's id; readers take the newest folder that was finished. A micro-batch that
is repeated after a stop has the same id and replaces its own folder, so nothing counts
twice. Older folders are not needed again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def keep_result(
    running: DataFrame, path: str, checkpoint: str, every: str | None = None, final: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Run the aggregation ``running``, keep its result under ``path``, and return it as it stands.

    Without ``every`` all files present are processed first. With an interval such as
    ``"1 minute"`` the query goes on in the session, and the result of this moment is
    returned. ``final`` turns running totals into the result that is stored.
    """
    spark = running.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        result = final(batch) if final else batch
        result.write.mode("overwrite").parquet(os.path.join(path, f"batch-{batch_id}"))

    writer = running.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if every:
        writer.trigger(processingTime=every).start()
    else:
        writer.trigger(availableNow=True).start().awaitTermination()
    empty = spark.createDataFrame([], running.schema)
    return read_result(spark, path, final(empty) if final else empty)


def read_result(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """The newest finished result under ``path``, or ``empty`` before there is one."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "batch-*", "_SUCCESS"))
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [file.getPath().getParent() for file in files]
    if not folders:
        return empty
    newest = max(folders, key=lambda folder: int(folder.getName().split("-")[1]))
    return spark.read.schema(empty.schema).parquet(newest.toString())
