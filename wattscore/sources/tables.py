"""Table access by name under one root folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "meter",
    "meter_validity",
    "series_definition",
    "availability_event",
    "planned_doc",
    "raw_series_doc",
    "metered_doc",
    "forecast",
    "forecast_delivery",
    "accuracy_published",
)


DOCUMENT_TABLES = ("planned_doc", "raw_series_doc", "metered_doc")


def read_table(spark: SparkSession, root: str, name: str, slot_fields=None) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference; the
    nested document shape is fixed); projections and filters applied later
    are pushed into the scan by Catalyst.  For document tables,
    ``slot_fields`` limits the slot fields read."""
    from wattscore.sources.schemas import TABLES, with_slot_fields

    reader = spark.read
    if name in TABLES:
        schema = TABLES[name]
        if slot_fields is not None and name in DOCUMENT_TABLES:
            schema = with_slot_fields(schema, slot_fields)
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def values(self, name: str) -> DataFrame:
        """A document table read with slot values only (no change times)."""
        return read_table(self.spark, self.root, name, slot_fields=("value",))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """Glob for a file stream over a table, matching it whether it is
        stored as one Parquet file or as a folder of files."""
        return f"{self.root.rstrip('/')}/{name}.parque[t]"
