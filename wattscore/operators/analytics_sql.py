"""DuckDB statements of the report analyses (default parameters)."""

from wattscore.functions.sqltext import with_ctes
from wattscore.operators.assets_sql import (
    GRID_LIMIT_CTE,
    GROUP_CAPACITY_CTE,
    METER_CAPACITY_CTE,
    METERED_CTES,
)
from wattscore.operators.availability_sql import AVAILABILITY_CTES
from wattscore.operators.scoring_sql import ADJUSTED_CTE, FORECAST_WINDOW_CTE, REPORT_CTES
from wattscore.operators.unpack_sql import CAPACITY_SLOTS_CTE, GRID_SLOTS_CTE

HORIZON_ROWS_CTE = ("horizon_rows", " UNION ALL ".join(
    f"SELECT *, '{h}' AS horizon, error_{h} AS error, abs_error_{h} AS abs_error FROM report"
    for h in ("baf", "da", "i2", "i3", "i4")))

SUMMARY_CTE = ("summary", """
SELECT group_id, provider_id, forecast_type, horizon, count(error) AS n,
       avg(CASE WHEN error IS NOT NULL THEN abs_error END) AS mae, avg(error) AS bias,
       sqrt(avg(error * error)) AS rmse
FROM horizon_rows GROUP BY group_id, provider_id, forecast_type, horizon
""")

_REPORT_ANALYSIS = REPORT_CTES + [HORIZON_ROWS_CTE]

PROVIDER_ERROR_SUMMARY_SQL = with_ctes(_REPORT_ANALYSIS + [SUMMARY_CTE], "SELECT * FROM summary")

PROVIDER_RANKING_SQL = with_ctes(_REPORT_ANALYSIS + [SUMMARY_CTE], """
SELECT group_id, forecast_type, horizon, provider_id, mae,
       CAST(rank() OVER (PARTITION BY group_id, forecast_type, horizon ORDER BY mae) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY group_id, forecast_type, horizon) AS INTEGER) AS providers
FROM summary WHERE mae IS NOT NULL""")

DAILY_ERROR_ROLLUP_SQL = with_ctes(_REPORT_ANALYSIS, """
SELECT group_id, CAST(ts AS DATE) AS day, provider_id, forecast_type, horizon,
       sum(abs_error) AS abs_error_sum,
       sum(CASE WHEN abs_error IS NOT NULL THEN metered END) AS metered_sum,
       sum(abs_error) / nullif(sum(CASE WHEN abs_error IS NOT NULL THEN metered END), 0) AS nmae,
       count(abs_error) AS hours
FROM horizon_rows GROUP BY group_id, CAST(ts AS DATE), provider_id, forecast_type, horizon""")

ACCURACY_BY_CLIENT_SQL = with_ctes(_REPORT_ANALYSIS, """
SELECT c.client_key, h.horizon, count(DISTINCT h.group_id) AS groups, avg(h.abs_error) AS mae
FROM horizon_rows h JOIN (
  SELECT DISTINCT group_id, lower(trim(client)) AS client_key FROM meter
  WHERE status IN (1, 2, 4) AND client IS NOT NULL AND trim(client) <> ''
) c ON c.group_id = h.group_id
GROUP BY c.client_key, h.horizon""")

HORIZON_SKILL_SQL = with_ctes(_REPORT_ANALYSIS + [SUMMARY_CTE], """
SELECT x.group_id, x.provider_id, x.forecast_type, x.horizon, (d.mae - x.mae) / d.mae AS skill
FROM summary x JOIN summary d
  ON d.group_id = x.group_id AND d.provider_id = x.provider_id AND d.forecast_type = x.forecast_type
WHERE d.horizon = 'da' AND d.mae > 0 AND x.horizon IN ('i2', 'i3', 'i4') AND x.mae IS NOT NULL""")

CAPACITY_FACTOR_HOURLY_SQL = with_ctes(
    METERED_CTES + [CAPACITY_SLOTS_CTE, METER_CAPACITY_CTE, GROUP_CAPACITY_CTE], """
SELECT m.group_id, m.ts, m.metered, c.capacity, m.metered / c.capacity AS capacity_factor
FROM metered_output m JOIN group_capacity c ON c.group_id = m.group_id AND c.ts = m.ts
WHERE c.capacity > 0 AND m.ts BETWEEN {start} AND {end}""")

GRID_CAP_LOSS_SQL = with_ctes(
    [FORECAST_WINDOW_CTE] + AVAILABILITY_CTES + [ADJUSTED_CTE, GRID_SLOTS_CTE, GRID_LIMIT_CTE], """
SELECT group_id, day, provider_id, forecast_type, horizon, sum(loss) AS loss_sum,
       count(CASE WHEN loss > 0 THEN 1 END) AS capped_hours
FROM (
  SELECT group_id, CAST(ts AS DATE) AS day, provider_id, forecast_type, horizon,
         CASE WHEN isfinite(before) AND isfinite(after) THEN before - after END AS loss
  FROM (
    SELECT a.*, x.horizon, x.before,
           CASE WHEN x.before > cap THEN cap ELSE x.before END AS after
    FROM (
      SELECT a.*, CASE WHEN g.grid_limit IS NULL OR isnan(g.grid_limit) THEN 1.7976931348623157e308
                       ELSE g.grid_limit END AS cap
      FROM adjusted a LEFT JOIN grid_limit g ON g.group_id = a.group_id AND g.ts = a.ts
    ) a, LATERAL (VALUES ('da', a.forecast_da), ('i2', a.forecast_i2), ('i3', a.forecast_i3),
                         ('i4', a.forecast_i4)) x(horizon, before)
  )
) GROUP BY group_id, day, provider_id, forecast_type, horizon""")

PLANNED_VS_ACTUAL_AVAILABILITY_SQL = with_ctes(AVAILABILITY_CTES, """
SELECT group_id, ts, availability_da, availability_actual, availability_da - availability_actual AS gap,
       abs(availability_da - availability_actual) AS abs_gap
FROM by_horizon WHERE availability_da IS NOT NULL AND availability_actual IS NOT NULL""")

METER_PLAN_CTE = ("meter_plan", """
SELECT meter_id, ts, value, event_id, modified FROM (
  SELECT s.meter_id, h.ts, e.value, e.event_id, e.modified,
         row_number() OVER (PARTITION BY s.meter_id, h.ts ORDER BY e.modified DESC, e.event_id DESC) AS rn
  FROM availability_event e
  JOIN series_definition s ON s.series_id = e.series_id AND s.series_type = 11
  JOIN (SELECT unnest(generate_series({start}, {end}, INTERVAL 1 HOUR)) AS ts) h
    ON e.valid_from <= h.ts AND h.ts <= e.valid_to
  WHERE e.modified <= {as_of} AND s.meter_id IS NOT NULL
) WHERE rn = 1
""")

METER_PLAN_AS_OF_SQL = with_ctes([METER_PLAN_CTE], "SELECT * FROM meter_plan")
PLANNED_UNAVAILABILITY_SQL = with_ctes([METER_PLAN_CTE], """
SELECT m.group_id, CAST(p.ts AS DATE) AS day, count(*) AS meter_hours, sum(100 - p.value) AS lost_percent_hours
FROM meter_plan p JOIN meter m ON m.meter_id = p.meter_id
WHERE p.value IS NOT NULL AND p.value < 100 AND m.group_id IS NOT NULL
GROUP BY m.group_id, CAST(p.ts AS DATE)""")

FORECAST_BIAS_CORRECTION_SQL = with_ctes(REPORT_CTES, """
SELECT t.group_id, t.ts, t.provider_id, t.forecast_type, b.bias, t.forecast_da - b.bias AS corrected,
       t.forecast_da - b.bias - t.metered AS error, abs(t.forecast_da - b.bias - t.metered) AS abs_error
FROM report t JOIN (
  SELECT group_id, provider_id, forecast_type, hour(ts) AS hour, avg(error_da) AS bias
  FROM report WHERE error_da IS NOT NULL AND NOT isnan(error_da) AND ts < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY group_id, provider_id, forecast_type, hour(ts)
) b ON b.group_id = t.group_id AND b.provider_id = t.provider_id AND b.forecast_type = t.forecast_type
   AND b.hour = hour(t.ts)
WHERE t.error_da IS NOT NULL AND NOT isnan(t.error_da) AND t.ts >= TIMESTAMP '2025-04-01 00:00:00'""")

OUTPUT_REGRESSION_SQL = with_ctes(REPORT_CTES, """
SELECT group_id, provider_id, count(*) AS n, regr_slope(metered, forecast_baf) AS slope,
       regr_intercept(metered, forecast_baf) AS intercept,
       CASE WHEN var_pop(metered) > 0 THEN power(corr(metered, forecast_baf), 2) END AS r2
FROM report
WHERE forecast_type = 3 AND isfinite(metered) AND isfinite(forecast_baf)
GROUP BY group_id, provider_id
HAVING count(*) >= 2 AND var_pop(forecast_baf) > 0""")

ANALYTICS_SQL = {
    "provider_error_summary": PROVIDER_ERROR_SUMMARY_SQL,
    "provider_ranking": PROVIDER_RANKING_SQL,
    "daily_error_rollup": DAILY_ERROR_ROLLUP_SQL,
    "accuracy_by_client": ACCURACY_BY_CLIENT_SQL,
    "horizon_skill": HORIZON_SKILL_SQL,
    "capacity_factor_hourly": CAPACITY_FACTOR_HOURLY_SQL,
    "grid_cap_loss": GRID_CAP_LOSS_SQL,
    "planned_vs_actual_availability": PLANNED_VS_ACTUAL_AVAILABILITY_SQL,
    "meter_plan_as_of": METER_PLAN_AS_OF_SQL,
    "planned_unavailability": PLANNED_UNAVAILABILITY_SQL,
    "forecast_bias_correction": FORECAST_BIAS_CORRECTION_SQL,
    "output_regression": OUTPUT_REGRESSION_SQL,
}

REVISION_LEAD_TIME_SQL = with_ctes(
    [(METER_PLAN_CTE[0], METER_PLAN_CTE[1].replace("{as_of}", "TIMESTAMP '9999-12-31 23:59:59'"))], """
SELECT meter_id, CAST(ts AS DATE) AS day, count(*) AS hours,
       avg((epoch_us(ts) - epoch_us(modified)) / 3600000000.0) AS mean_lead_hours,
       min((epoch_us(ts) - epoch_us(modified)) / 3600000000.0) AS min_lead_hours,
       count(CASE WHEN epoch_us(ts) < epoch_us(modified) THEN 1 END) AS late_hours
FROM meter_plan GROUP BY meter_id, CAST(ts AS DATE)""")

FORECAST_COVERAGE_SQL = with_ctes([FORECAST_WINDOW_CTE], """
SELECT group_id, provider_id, forecast_type, day,
       len(generate_series(greatest(CAST(day AS TIMESTAMP), {start}),
                           least(CAST(day AS TIMESTAMP) + INTERVAL 23 HOUR, {end}), INTERVAL 1 HOUR)) AS expected_hours,
       coalesce(delivered_hours, 0) AS delivered_hours, coalesce(n - delivered_hours, 0) AS repeated_rows,
       coalesce(no_day_ahead_hours, 0) AS no_day_ahead_hours, coalesce(delivered_hours, 0) / len(generate_series(greatest(CAST(day AS TIMESTAMP), {start}),
                           least(CAST(day AS TIMESTAMP) + INTERVAL 23 HOUR, {end}), INTERVAL 1 HOUR)) AS coverage
FROM (
  SELECT DISTINCT group_id, provider_id, forecast_type,
         CAST(unnest(generate_series(date_trunc('day', {start}), {end}, INTERVAL 1 DAY)) AS DATE) AS day
  FROM forecast_window
) LEFT JOIN (
  SELECT group_id, provider_id, forecast_type, CAST(ts AS DATE) AS day, count(DISTINCT ts) AS delivered_hours,
         count(*) AS n, count(DISTINCT CASE WHEN da IS NULL OR isnan(da) THEN ts END) AS no_day_ahead_hours
  FROM forecast_window GROUP BY group_id, provider_id, forecast_type, CAST(ts AS DATE)
) USING (group_id, provider_id, forecast_type, day)""")

ANALYTICS_SQL["revision_lead_time"] = REVISION_LEAD_TIME_SQL
ANALYTICS_SQL["forecast_coverage"] = FORECAST_COVERAGE_SQL
