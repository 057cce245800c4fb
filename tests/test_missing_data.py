"""Days, branches and values that are missing from the inputs."""

import json
from dataclasses import replace
from datetime import timedelta

from tests.factories import T0, forecasts, hours_of, metered, planned, ts, validity, worked_example
from wattscore.config import RunWindow
from wattscore.operators import quality
from wattscore.operators.analytics import forecast_coverage
from wattscore.plans.publish import ReportTable, publish_report
from wattscore.plans.report import report_stages, stage_counts
from wattscore.sources.json_docs import read_json_documents, write_json_documents

WINDOW = RunWindow(T0, T0 + timedelta(days=1), None)


def test_stages_are_counted_without_metered_output(spark, scratch):
    inputs = replace(worked_example(spark), metered_doc=metered(spark, []))
    stages = report_stages(inputs, WINDOW)
    want = {name: getattr(stages, name).count() for name in ("forecast", "availability", "adjusted", "capped", "report")}
    assert {r.stage: r.row_count for r in stage_counts(spark, inputs, WINDOW).collect()} == want
    assert want["forecast"] > 0 and want["report"] == 0
    metrics = publish_report(ReportTable(spark, scratch), inputs, WINDOW)["metrics"]
    assert metrics["forecast_rows"] == want["forecast"] and metrics["report_rows"] == 0


def test_coverage_shows_days_without_forecasts(spark):
    row = worked_example(spark).forecast.first()
    day = row.ts.date()
    found = forecast_coverage(forecasts(spark, [tuple(row)]), RunWindow(f"{day - timedelta(days=1)} 00:00:00", f"{day + timedelta(days=1)} 23:00:00", None)).collect()
    assert sorted((r.day, r.expected_hours, r.delivered_hours) for r in found) == [(day + timedelta(days=d), 24, int(d == 0)) for d in (-1, 0, 1)]


def test_documents_with_bad_dates_are_rejected_as_they_are(spark, scratch):
    write_json_documents(planned(spark, [(1, 1, 5, 9, T0, 60, 0, 0, hours_of(lambda h: [1.0], 1))]), scratch + "/good")
    good = spark.read.text(scratch + "/good").first().value
    bad = json.loads(good)
    bad["hours"][0]["slots"][0]["modified"] = {"$date": "yesterday"}
    lines = [json.dumps(bad), good, "{", ""]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(scratch + "/in")
    read = read_json_documents(spark, scratch + "/in", reject_path=scratch + "/rejected")
    assert [r.doc_id for r in read.collect()] == [1]
    assert {r.value for r in spark.read.text(scratch + "/rejected").collect()} == {lines[0], "{"}


def test_far_ends_of_validity_cost_no_rows(spark):
    """An end in the year 9999 is no longer to list than the starts of its meter reach."""
    rows = validity(spark, [(1, ts("2024-01-01 00:00:00"), ts("9999-12-31 00:00:00")), (1, ts("2024-03-01 00:00:00"), ts("2024-04-01 00:00:00")),
                            (2, ts("1900-01-01 00:00:00"), ts("9999-12-31 00:00:00")), (2, None, ts("9999-12-31 00:00:00"))])
    pairs = quality.overlapping_validity(rows, bucket_days=1)
    assert [tuple(r) for r in pairs.collect()] == [(1, ts("2024-03-01 00:00:00"), ts("2024-04-01 00:00:00"))]
