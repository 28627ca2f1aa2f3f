from pyspark.sql import DataFrameWriter

from custometry.sources.sinks import write_table

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitions_are_written_side_by_side(spark, scratch, monkeypatch):
    before, seen, write = spark.conf.get(SETTING), [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: seen.append(int(spark.conf.get(SETTING))) or write(self, path))
    rows = spark.range(100).selectExpr("id", "id % 60 AS part")
    write_table(rows, f"{scratch}/table", ["part"])
    assert seen[0] > 1 and spark.conf.get(SETTING) == before
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/table").collect())) == sorted(map(tuple, rows.collect()))
