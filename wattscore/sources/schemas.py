"""Declared schemas of the inputs and of the accuracy report."""

from __future__ import annotations

from pyspark.sql import types as T

SLOT = T.StructType([
    T.StructField("value", T.DoubleType()),
    T.StructField("modified", T.TimestampNTZType()),
])
HOUR = T.StructType([T.StructField("slots", T.ArrayType(SLOT))])
HOURS = T.ArrayType(HOUR)

PLANNED_DOC = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("series_type", T.IntegerType()),
    T.StructField("day", T.TimestampNTZType()),
    T.StructField("slot_minutes", T.IntegerType()),
    T.StructField("day_ahead_ms", T.IntegerType()),
    T.StructField("utc_offset_ms", T.IntegerType()),
    T.StructField("hours", HOURS),
])

RAW_SERIES_DOC = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("series_type", T.IntegerType()),
    T.StructField("day", T.TimestampNTZType()),
    T.StructField("slot_minutes", T.IntegerType()),
    T.StructField("hours", HOURS),
])

METERED_DOC = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("day", T.TimestampNTZType()),
    T.StructField("last_modified", T.TimestampNTZType()),
    T.StructField("hours", HOURS),
])

AVAILABILITY_EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("ref_from", T.TimestampNTZType()),
    T.StructField("ref_to", T.TimestampNTZType()),
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("modified", T.TimestampNTZType()),
])

FORECAST = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("provider_id", T.IntegerType()),
    T.StructField("forecast_type", T.IntegerType()),
    T.StructField("baf", T.DoubleType()),
    T.StructField("da", T.DoubleType()),
    T.StructField("i2", T.DoubleType()),
    T.StructField("i3", T.DoubleType()),
    T.StructField("i4", T.DoubleType()),
])

FORECAST_DELIVERY = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("provider_id", T.IntegerType()),
    T.StructField("forecast_type", T.IntegerType()),
    T.StructField("delivered", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])

METER = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("meter_class", T.StringType()),
])

METER_VALIDITY = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])

SERIES_DEFINITION = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("series_type", T.IntegerType()),
])

# The 32 report columns in published order.
REPORT_KEY = ("group_id", "ts", "provider_id", "forecast_type")
REPORT_COLUMNS = (
    "group_id", "ts", "provider_id", "forecast_type",
    "metered", "capacity", "grid_limit", "availability_actual",
    "forecast_baf", "error_baf", "abs_error_baf", "cap_error_baf",
    "forecast_da", "availability_da", "error_da", "abs_error_da", "cap_error_da",
    "forecast_i2", "availability_i2", "error_i2", "abs_error_i2", "cap_error_i2",
    "forecast_i3", "availability_i3", "error_i3", "abs_error_i3", "cap_error_i3",
    "forecast_i4", "availability_i4", "error_i4", "abs_error_i4", "cap_error_i4",
)
REPORT = T.StructType(
    [
        T.StructField("group_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("provider_id", T.IntegerType()),
        T.StructField("forecast_type", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in REPORT_COLUMNS[4:]]
)

# Declared read schema of every input table.
TABLES = {
    "meter": METER,
    "meter_validity": METER_VALIDITY,
    "series_definition": SERIES_DEFINITION,
    "availability_event": AVAILABILITY_EVENT,
    "planned_doc": PLANNED_DOC,
    "raw_series_doc": RAW_SERIES_DOC,
    "metered_doc": METERED_DOC,
    "forecast": FORECAST,
    "forecast_delivery": FORECAST_DELIVERY,
    "accuracy_published": REPORT,
}


def with_slot_fields(schema: T.StructType, keep=("value",)) -> T.StructType:
    """``schema`` with only the ``keep`` fields in each slot.

    Reading a document table with it makes the Parquet reader skip the other
    leaf columns of the nested ``hours`` array (Catalyst cannot prune fields
    that are only reached through ``posexplode``)."""
    slot = T.StructType([f for f in SLOT.fields if f.name in keep])
    hours = T.ArrayType(T.StructType([T.StructField("slots", T.ArrayType(slot))]))
    return T.StructType([T.StructField(f.name, hours) if f.name == "hours" else f for f in schema.fields])
