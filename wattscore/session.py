"""Spark session settings for the jobs and a shared-folder helper."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Documents written apart by outcome need no sort first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.ui.enabled": "false",
}


def large_run_conf(input_bytes: int, executor_cores: int, executors: int,
                   target_partition_bytes: int = 128 * 1024 * 1024) -> dict:
    """Settings that size shuffles and scans for a run over ``input_bytes``.

    The initial shuffle partition count is chosen so that each partition
    holds about ``target_partition_bytes`` of the largest shuffle (the
    exploded revision matches are several times the event log), never fewer
    than two waves of tasks; adaptive execution then coalesces small
    partitions and splits skewed ones.  Broadcasts stay at Spark's size
    threshold, checked at run time on the measured size of each side.
    """
    slots = executor_cores * executors
    partitions = max(2 * slots, int(4 * input_bytes / target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def build_session(master: str | None = None, app: str = "wattscore", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write staged tables and streaming checkpoints below it, never to a
    machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of ``name``."""
    return f"{shared_folder(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the written table.

    Later steps read the files instead of computing ``df`` again, also after
    an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
