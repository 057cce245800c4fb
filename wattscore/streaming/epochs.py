"""An idempotent micro-batch sink: one folder per epoch, merged on read.

``foreachBatch`` may replay an epoch after a restart; writing each epoch to
its own folder with ``overwrite`` makes the replay replace, not repeat, its
rows.  Streaming aggregations in ``update`` mode emit a key again whenever
it changes, so the current value of a key is its row from the latest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def epoch_writer(root: str):
    """A ``foreachBatch`` function writing each epoch under ``root``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/epoch={epoch_id}")

    return write


def read_epochs(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows written by ``epoch_writer`` with their ``epoch`` number."""
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/epoch=*").withColumn(
            "epoch", F.regexp_extract(F.input_file_name(), r"epoch=(\d+)", 1).cast("long"))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("long"))
        raise


def latest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of the latest epoch for every key; an epoch holds a key once.

    The pick is an aggregate, so each task sends on one row a key, however
    many epochs have been written.
    """
    columns = [c for c in rows.columns if c != "epoch"]
    newest = rows.groupBy(*key).agg(*(F.max_by(c, "epoch").alias(c) for c in columns if c not in key))
    return newest.select(*columns)
