"""Documents chosen or left out by id, without moving their texts where the ids are few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

MOST_BROADCAST = 1_000_000


def sized(ids: DataFrame) -> DataFrame:
    """``ids`` written once, and marked for broadcast if it has at most ``MOST_BROADCAST`` rows."""
    checkpoint_root(ids.sparkSession)
    written = ids.checkpoint()
    return F.broadcast(written) if written.count() <= MOST_BROADCAST else written


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without an id stay."""
    return docs.join(sized(dropped.select("doc_id").distinct()), "doc_id", "left_anti")
