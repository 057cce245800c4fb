"""Every query with a SQL statement matches DuckDB over the same tables."""

import pytest

from tests.compare import diff_rows, duck_rows, spark_rows
from wattscore import jobs
from wattscore.operators import (
    analytics_sql, assets_sql, availability_sql, completeness_sql, deliveries_sql, plan_log_sql, quality_sql, scoring_sql,
    skill_sql, unpack_sql,
)
from wattscore.plans import report_sql

CASES = {
    "accuracy_report": scoring_sql.ACCURACY_REPORT_SQL,
    "forecast_errors": scoring_sql.FORECAST_ERRORS_SQL,
    "accuracy_report_full_refresh": scoring_sql.ACCURACY_REPORT_FULL_REFRESH_SQL,
    "forecast_as_known": deliveries_sql.FORECAST_AS_KNOWN_SQL,
    "accuracy_as_known": scoring_sql.ACCURACY_AS_KNOWN_SQL,
    "plan_history": plan_log_sql.PLAN_HISTORY_SQL,
    "outage_compliance": plan_log_sql.OUTAGE_COMPLIANCE_SQL,
    "metered_completeness": completeness_sql.METERED_COMPLETENESS_SQL,
    "metered_settlement": completeness_sql.METERED_SETTLEMENT_SQL,
    "error_attribution": skill_sql.ERROR_ATTRIBUTION_SQL,
    "persistence_skill": skill_sql.PERSISTENCE_SKILL_SQL,
    "forecast_bands": skill_sql.FORECAST_BANDS_SQL,
    "portfolio_netting": skill_sql.PORTFOLIO_NETTING_SQL,
    "forecast_window": scoring_sql.FORECAST_WINDOW_SQL,
    "adjust_forecasts": scoring_sql.ADJUST_FORECASTS_SQL,
    "cap_forecasts": scoring_sql.CAP_FORECASTS_SQL,
    "unpack_availability_slots": unpack_sql.UNPACK_AVAILABILITY_SLOTS_SQL,
    "unpack_capacity_slots": unpack_sql.UNPACK_CAPACITY_SLOTS_SQL,
    "unpack_grid_limit_slots": unpack_sql.UNPACK_GRID_LIMIT_SLOTS_SQL,
    "unpack_metered_readings": unpack_sql.UNPACK_METERED_READINGS_SQL,
    "cutoff_calendar": availability_sql.CUTOFF_CALENDAR_SQL,
    "event_envelopes": availability_sql.EVENT_ENVELOPES_SQL,
    "match_events": availability_sql.MATCH_EVENTS_SQL,
    "availability_as_of": availability_sql.AVAILABILITY_AS_OF_DA_1_SQL,
    "availability_by_horizon": availability_sql.AVAILABILITY_BY_HORIZON_SQL,
    "actual_availability": availability_sql.ACTUAL_AVAILABILITY_SQL,
    "meter_capacity_hourly": assets_sql.METER_CAPACITY_HOURLY_SQL,
    "group_capacity": assets_sql.GROUP_CAPACITY_SQL,
    "grid_limit": assets_sql.GRID_LIMIT_SQL,
    "metered_output": assets_sql.METERED_OUTPUT_SQL,
    "meter_hourly_output": assets_sql.METER_HOURLY_OUTPUT_SQL,
    "active_meters": assets_sql.ACTIVE_METERS_SQL,
    "group_attributes": assets_sql.GROUP_ATTRIBUTES_SQL,
    "stage_counts": report_sql.STAGE_COUNTS_SQL,
    "report_preview": report_sql.REPORT_PREVIEW_SQL,
    "report_restatement_diff": report_sql.REPORT_RESTATEMENT_DIFF_SQL,
    **quality_sql.QUALITY_SQL,
    **analytics_sql.ANALYTICS_SQL,
}

# The dirty copy exercises the null, repeat and tie rules on the core chain.
ODD_CASES = ("accuracy_report", "availability_by_horizon", "match_events", "group_capacity", "grid_limit",
             "metered_output", "validate_day_documents", "duplicate_forecasts", "event_quality_issues",
             "meter_validity_intervals", "overlapping_validity", "forecast_as_known", "accuracy_as_known", "plan_history",
             "outage_compliance", "metered_completeness", "metered_settlement")


def _check(spark, folder, name):
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(folder, CASES[name])
    problems = diff_rows(got, want)
    assert not problems, f"{name}: " + "; ".join(problems[:3])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_duckdb_on_dirty_copy(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)
