"""Plan shape of the report: no Python, no cartesian products, scans pruned."""

import re

from tests.factories import worked_example
from tests.test_worked_example import WINDOW
from wattscore.plans.report import accuracy_report


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_or_cartesian(spark):
    plan = _plan(accuracy_report(worked_example(spark), WINDOW))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan


def test_report_scan_is_pruned_and_filtered(spark, data_root):
    from wattscore import jobs

    df = jobs.accuracy_report(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2025-03-03T00:00)" in plan
    # The forecast scan reads the nine columns it needs, never the delivered hour.
    forecast_scans = [line for line in plan.splitlines() if "forecast.parquet" in line]
    assert forecast_scans and all("hour:" not in line.split("ReadSchema:")[-1] for line in forecast_scans)


def test_large_run_conf_sizes_partitions():
    from wattscore.session import large_run_conf

    conf = large_run_conf(input_bytes=100 * 2**40, executor_cores=4, executors=1000)
    assert int(conf["spark.sql.shuffle.partitions"]) >= 8000
    small = large_run_conf(input_bytes=2**20, executor_cores=4, executors=10)
    assert int(small["spark.sql.shuffle.partitions"]) == 80


def test_availability_match_join_is_splittable_and_pre_aggregated(spark):
    from wattscore.operators.availability import _visible_revisions

    inp = worked_example(spark)
    plan = _plan(_visible_revisions(inp.planned_doc, inp.availability_event, inp.series_definition, WINDOW))
    lines = plan.splitlines()
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin" in line and "Inner" in line
             and "bucket" in line]
    assert joins, plan
    assert "LeftOuter" not in lines[joins[0]]
    # Revisions are reduced per document span on the join's own partitioning
    # before any exchange: an aggregate sits between the join and the next shuffle.
    above = lines[:joins[0]]
    nearest_exchange = max(i for i, line in enumerate(above) if "Exchange" in line)
    assert any("HashAggregate" in line for line in above[nearest_exchange + 1:]), "\n".join(above)


def test_hot_meter_day_is_split_and_nothing_is_ranked(spark, data_root):
    from wattscore import jobs

    small = {"spark.sql.shuffle.partitions": "16",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        df = jobs.availability_by_horizon(spark, f"{data_root}/sf0.001")
        df.collect()
        plan = _plan(df)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true)" in plan
    # Windows look at the few document hours of one meter-hour, never at the changes of a series.
    specs = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    assert all(re.match(r"group_id#\d+L?, meter_id#\d+L?, ts#\d+, specified", spec) for spec in specs), specs


def test_analyses_evaluate_the_report_once(spark, data_root):
    from wattscore import jobs

    for job in (jobs.horizon_skill, jobs.forecast_bias_correction):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert sum("FileScan" in line and "forecast.parquet" in line for line in plan.splitlines()) == 1


def test_each_revision_is_weighed_once_for_all_views(spark):
    from wattscore.operators.availability import _meter_views, _visible_revisions

    inp = worked_example(spark)
    plan = _plan(_meter_views(_visible_revisions(inp.planned_doc, inp.availability_event, inp.series_definition, WINDOW)))
    assert "Window" not in plan and all(line.count("max_by(") <= 1 for line in plan.splitlines())


def test_plan_history_sorts_without_aggregating(spark):
    from wattscore.operators.plan_log import plan_history

    inp = worked_example(spark)
    plan = _plan(plan_history(inp.availability_event, inp.series_definition, WINDOW))
    assert "Window" in plan and "Aggregate" not in plan


def test_only_the_latest_revisions_are_spread_over_hours(spark):
    from wattscore.operators.availability import _meter_views, _visible_revisions

    inp = worked_example(spark)
    revisions = _visible_revisions(inp.planned_doc, inp.availability_event, inp.series_definition, WINDOW)
    # Five revisions of one day, each with a lead-in, a body and a tail.
    assert revisions.count() <= 5 * 3
    assert _meter_views(revisions).select("group_id", "ts").distinct().count() == 24


def test_ranges_without_any_hour_do_not_meet_documents(spark):
    from pyspark.sql import functions as F

    from wattscore.operators.availability import _revision_day_ranges, event_envelopes

    inp = worked_example(spark)
    # Plans that fill their reference interval have neither a lead-in nor a tail.
    filled = inp.availability_event.withColumns({"ref_from": F.col("valid_from"), "ref_to": F.col("valid_to")})
    envelopes = event_envelopes(filled, inp.series_definition).withColumns({"mod_sec": F.lit(0), "order": F.lit(0)})
    assert _revision_day_ranges(envelopes, F.lit(0), F.lit(100_000)).count() == filled.count()


def test_capacity_moves_days_of_meters_not_hours(spark):
    from wattscore.operators.assets import group_capacity

    inp = worked_example(spark)
    keys = re.findall(r"hashpartitioning\(([^)]*)", _plan(group_capacity(inp.raw_series_doc, inp.meter_validity, WINDOW)))
    assert any("start#" in key for key in keys) and not any("ts#" in key for key in keys), keys
