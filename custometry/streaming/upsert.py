"""Keyed upserts from ``foreachBatch`` into an append-only table.

Each micro-batch delivers the *current* values of the keys it changed (the
streaming aggregation runs in update mode), never deltas. The batch is
appended as its own ``batch_id`` partition, and the table's current state is
the row of each key from its latest batch. A replayed batch after a failure
finds its partition already committed and writes nothing, which together with
the query's checkpoint gives exactly-once tables. Nothing is ever deleted;
a periodic compaction can write ``current(...)`` to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.sources.sinks import is_committed

BATCH_COLUMN = "batch_id"


def upsert(updates: DataFrame, table: str, batch_id: int) -> None:
    """Record the current values of the keys changed in one micro-batch."""
    path = f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    if is_committed(updates.sparkSession, path):
        return
    # Rows left by an interrupted write of this batch hold the same values again.
    updates.write.mode("append").parquet(path)


def current(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Latest row of every key (one group per key holds at most one row per batch)."""
    log = spark.read.parquet(table)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, "_row.*")
