"""Writers for result tables and id lists.

Writers never delete: a target folder that already holds data is an error
(``write_csv``, ``write_table``) or, for steps that must be safe to re-run,
is left as it is once complete (``write_once``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Partitions of a table that one task writes side by side.
OPEN_FILES = 50


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a headed CSV folder (one file per task); returns the path.

    Text is written as is: leading and trailing spaces are kept."""
    writer = (df.write.mode("errorifexists").option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table folder; returns the path.

    A task keeps a file open for each of up to ``OPEN_FILES`` partitions, so that
    rows needn't be sorted by partition first, which would spill large tasks to disk."""
    writer = df.write.mode("errorifexists")
    if not partition_by:
        writer.parquet(path)
        return path
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, max(OPEN_FILES, int(before)))
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(name, before)
    return path


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished (its success marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def finished(spark: SparkSession, path: str) -> str | None:
    """The folder of the finished attempt to write ``path`` once, if there is one."""
    attempt = 0
    while exists(spark, f"{path}/attempt-{attempt}"):
        if is_committed(spark, f"{path}/attempt-{attempt}"):
            return f"{path}/attempt-{attempt}"
        attempt += 1
    return None


def exists(spark: SparkSession, path: str) -> bool:
    """True when there is anything at ``path``, finished or not."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException:
        return False


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` under ``path`` unless a finished write is there; returns its folder.

    Each attempt has a folder of its own, so files that an interrupted attempt
    left behind are never read, and nothing has to be deleted.
    """
    done = finished(df.sparkSession, path)
    if done:
        return done
    attempt = 0
    while exists(df.sparkSession, f"{path}/attempt-{attempt}"):
        attempt += 1
    return write_table(df, f"{path}/attempt-{attempt}", partition_by)
