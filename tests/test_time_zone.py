"""Time arithmetic on timestamp_ntz must not depend on the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.factories import worked_example
from tests.test_worked_example import WINDOW
from wattscore.functions.time import epoch_micros, epoch_seconds, hour_bucket
from wattscore.plans.report import accuracy_report


def _in_zone(spark, zone, fn):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_values_ignore_session_zone(spark):
    # 02:30 on 2025-03-30 does not exist in Madrid local time (clocks jump at 02:00).
    texts = ["2025-03-30 02:30:00.250000", "2025-10-26 02:30:00", "1969-12-31 23:59:59.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))

    def values():
        return [tuple(r) for r in df.select(epoch_micros("ts"), epoch_seconds("ts"), hour_bucket("ts")).collect()]

    want = []
    for t in texts:
        us = round(datetime.fromisoformat(t).replace(tzinfo=timezone.utc).timestamp() * 1_000_000)
        want.append((us, us // 1_000_000, us // 3_600_000_000))
    assert _in_zone(spark, "UTC", values) == want
    assert _in_zone(spark, "Europe/Madrid", values) == want
    assert _in_zone(spark, "America/Los_Angeles", values) == want


def test_report_same_in_any_session_zone(spark):
    inp = worked_example(spark)
    utc = sorted(tuple(r) for r in _in_zone(spark, "UTC", lambda: accuracy_report(inp, WINDOW).collect()))
    madrid = sorted(tuple(r) for r in _in_zone(spark, "Europe/Madrid", lambda: accuracy_report(inp, WINDOW).collect()))
    assert utc == madrid


def test_unset_session_zone_is_accepted(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.unset("spark.sql.session.timeZone")
    try:
        df = spark.createDataFrame([("1970-01-01 01:00:00",)], "t string")
        got = df.select(epoch_micros(F.col("t").cast("timestamp_ntz"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == 3_600_000_000
