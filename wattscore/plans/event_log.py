"""The stored availability event log and merging revision batches into it.

The log is a versioned table partitioned by ranges of ``event_id``.  Ids grow
in load order, so a batch of recent revisions rewrites only the last
partitions, and their number grows with the log.  The merge commits atomically, so applying the same batch twice leaves the log unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscore.functions.time import floor_div
from wattscore.plans.publish import VersionedTable
from wattscore.sources.schemas import AVAILABILITY_EVENT

#: Ids in one partition, a file of some hundred megabytes.
IDS_PER_PARTITION = 4_000_000


class EventLog(VersionedTable):
    schema = AVAILABILITY_EVENT
    partition = "id_range"

    def __init__(self, spark: SparkSession, root: str, ids_per_partition: int = IDS_PER_PARTITION):
        super().__init__(spark, root)
        self.ids_per_partition = ids_per_partition

    def partition_value(self) -> F.Column:
        return floor_div(F.col("event_id"), self.ids_per_partition)

    def merge_batch(self, batch: DataFrame) -> dict:
        """Store every revision of ``batch`` once, replacing stored revisions
        with the same ``event_id``."""
        return self.merge_by_key(batch, ["event_id"], "merge_batch")
