"""Relational sources and sinks through Spark's JDBC data source.

Master data, the event log, forecasts and the published report often live
in a relational database.  Reads push the row filter into the database and
can be split into parallel ranges; writes append in batches.  No driver jar
ships with this package: put the database's JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    where: str | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read ``table`` (optionally only rows matching ``where``), split into
    ``num_partitions`` parallel range reads on ``partition_column``."""
    source = f"(SELECT * FROM {table} WHERE {where}) filtered" if where else table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows."""
    writer = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
