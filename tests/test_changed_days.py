"""Restating single days of the published report, on made-up rows."""

from dataclasses import replace
from datetime import timedelta

from tests.compare import diff_rows, spark_rows
from tests.factories import T0, hours_of, metered, meters, ts, worked_example
from tests.test_worked_example import WINDOW
from wattscore.plans.changed_days import days_of_documents, restate_days
from wattscore.plans.publish import ReportTable
from wattscore.plans.report import accuracy_report
from wattscore.sources.schemas import REPORT, REPORT_COLUMNS


def stale(spark, keys):
    return spark.createDataFrame([(group, at, 1, 3) + (7.0,) * (len(REPORT_COLUMNS) - 4) for group, at in keys], REPORT)


def test_documents_reach_the_days_of_their_slots(spark):
    docs = metered(spark, [
        (1, 1, 5, T0, T0, hours_of(lambda h: [1.0], 24)),
        (2, 2, 5, T0, T0, hours_of(lambda h: [None] * 4, 23)),  # slot 3 of hour 22 lies an hour after midnight
        (3, 3, 5, T0, T0, None), (4, 4, 5, T0, T0, hours_of(lambda h: None, 30)),
        (5, 5, 5, T0, None, None), (6, 6, 5, T0, T0 - timedelta(seconds=1), None), (7, 7, 6, T0, T0, None)])
    known = meters(spark, [(5, 1, 1, None, None, None), (6, 1, 3, None, None, None)])
    days = sorted((r.group_id, r.date.day) for r in days_of_documents(docs, known, T0).collect())
    assert days == [(1, 10), (2, 10), (2, 11), (3, 10), (4, 10)]
    assert 5 in {r.group_id for r in days_of_documents(docs, known).collect()}


def test_only_changed_days_are_replaced(spark, scratch):
    inputs = worked_example(spark)
    # A second day a month later, whose only hour of forecasts has no metered output any more.
    later = inputs.metered_doc.unionByName(metered(spark, [(30, 1, 10, T0 + timedelta(days=30), ts("2024-02-20 00:00:00"), hours_of(lambda h: [None], 24))]))
    inputs = replace(inputs, metered_doc=later)
    window = replace(WINDOW, start="2024-01-10 00:00:00", end="2024-02-20 00:00:00")
    kept = [(1, T0 + timedelta(days=12)), (2, T0 + timedelta(hours=3)), (1, ts("2024-02-20 05:00:00")), (1, ts("2024-02-20 05:00:00"))]
    gone = [(1, T0 + timedelta(hours=17)), (1, T0 + timedelta(hours=1)), (1, T0 + timedelta(days=30, hours=2))]
    table = ReportTable(spark, scratch)
    table.overwrite(stale(spark, kept + gone))
    days = days_of_documents(inputs.metered_doc, inputs.meter)
    wanted = spark_rows(stale(spark, kept)) + spark_rows(accuracy_report(inputs, window.with_since(None)))
    for _ in range(2):
        assert restate_days(table, inputs, days, window)
        assert diff_rows(spark_rows(table.read()), wanted) == []
    version = table.manifest()["version"]
    assert not restate_days(table, inputs, days.limit(0), window) and table.manifest()["version"] == version
