"""DuckDB statements of forecast adjustment, capping and scoring."""

from wattscore.functions.sqltext import with_ctes
from wattscore.operators.assets_sql import (
    GRID_LIMIT_CTE,
    GROUP_CAPACITY_CTE,
    METER_CAPACITY_CTE,
    METERED_CTES,
)
from wattscore.operators.availability_sql import AVAILABILITY_CTES
from wattscore.operators.deliveries_sql import KNOWN_CTE, KNOWN_FORECAST_CTE
from wattscore.operators.unpack_sql import CAPACITY_SLOTS_CTE, GRID_SLOTS_CTE

FORECAST_WINDOW_CTE = ("forecast_window", """
SELECT group_id, ts, provider_id, forecast_type, baf, da, i2, i3, i4
FROM forecast WHERE ts BETWEEN {start} AND {end}
""")


def _fill(col: str, value: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN {value} ELSE {col} END"


_avail = ["availability_actual", "availability_da", "availability_i2", "availability_i3", "availability_i4"]

ADJUSTED_CTE = ("adjusted", f"""
SELECT group_id, ts, provider_id, forecast_type, baf AS forecast_baf,
  {', '.join(
      f"CASE WHEN forecast_type = 3 THEN coalesce({h} * availability_{h} / 100.0, {h}) ELSE {h} END AS forecast_{h}"
      for h in ('da', 'i2', 'i3', 'i4'))},
  {', '.join(_avail)}
FROM (
  SELECT f.group_id, f.ts, f.provider_id, f.forecast_type, f.baf, f.da, f.i2, f.i3, f.i4,
         {', '.join(_fill('a.' + c, '100.0') + ' AS ' + c for c in _avail)}
  FROM forecast_window f LEFT JOIN by_horizon a ON a.group_id = f.group_id AND a.ts = f.ts
  WHERE f.forecast_type IN (3, 6)
)
""")

CAPPED_CTE = ("capped", f"""
SELECT group_id, ts, provider_id, forecast_type, forecast_baf,
  {', '.join(f"CASE WHEN forecast_{h} > cap THEN cap ELSE forecast_{h} END AS forecast_{h}"
             for h in ('da', 'i2', 'i3', 'i4'))},
  {', '.join(_avail)}, grid_limit
FROM (
  SELECT a.*, g.grid_limit, {_fill('g.grid_limit', '1.7976931348623157e308')} AS cap
  FROM adjusted a LEFT JOIN grid_limit g ON g.group_id = a.group_id AND g.ts = a.ts
)
""")

ERRORS_CTE = ("errors", f"""
SELECT group_id, ts, provider_id, forecast_type, metered, capacity, grid_limit, availability_actual,
  forecast_baf, forecast_baf - metered AS error_baf, abs(forecast_baf - metered) AS abs_error_baf,
  (forecast_baf - metered) / nullif(capacity, 0) AS cap_error_baf,
  {', '.join(
      f"forecast_{h}, availability_{h}, forecast_{h} - metered AS error_{h}, "
      f"abs(forecast_{h} - metered) AS abs_error_{h}, (forecast_{h} - metered) / nullif(capacity, 0) AS cap_error_{h}"
      for h in ('da', 'i2', 'i3', 'i4'))}
FROM (
  SELECT c.*, {_fill('m.metered', '0.0')} AS metered, k.capacity
  FROM capped c
  JOIN metered_output m ON m.group_id = c.group_id AND m.ts = c.ts
  LEFT JOIN group_capacity k ON k.group_id = c.group_id AND k.ts = c.ts
)
""")

SCORING_CTES = (
    [FORECAST_WINDOW_CTE] + AVAILABILITY_CTES
    + [ADJUSTED_CTE, GRID_SLOTS_CTE, GRID_LIMIT_CTE, CAPPED_CTE]
    + METERED_CTES + [CAPACITY_SLOTS_CTE, METER_CAPACITY_CTE, GROUP_CAPACITY_CTE, ERRORS_CTE]
)
REPORT_CTE = ("report", "SELECT DISTINCT * FROM errors")
REPORT_CTES = SCORING_CTES + [REPORT_CTE]

FORECAST_WINDOW_SQL = with_ctes([FORECAST_WINDOW_CTE], "SELECT * FROM forecast_window")
ADJUST_FORECASTS_SQL = with_ctes(
    [FORECAST_WINDOW_CTE] + AVAILABILITY_CTES + [ADJUSTED_CTE], "SELECT * FROM adjusted")
CAP_FORECASTS_SQL = with_ctes(
    [FORECAST_WINDOW_CTE] + AVAILABILITY_CTES + [ADJUSTED_CTE, GRID_SLOTS_CTE, GRID_LIMIT_CTE, CAPPED_CTE],
    "SELECT * FROM capped")
FORECAST_ERRORS_SQL = with_ctes(SCORING_CTES, "SELECT * FROM errors")
ACCURACY_REPORT_SQL = with_ctes(REPORT_CTES, "SELECT * FROM report")


def all_metered(ctes: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The statement with every metered document counted, whatever its change time."""
    return [(name, body.replace("d.last_modified >= {since} AND ", "") if name == "metered_readings" else body) for name, body in ctes]


ACCURACY_REPORT_FULL_REFRESH_SQL = with_ctes(all_metered(REPORT_CTES), "SELECT * FROM report")

# The report over the forecasts as known at each cutoff.
AS_KNOWN_CTES = [KNOWN_CTE, KNOWN_FORECAST_CTE, *REPORT_CTES]
ACCURACY_AS_KNOWN_SQL = with_ctes(AS_KNOWN_CTES, "SELECT * FROM report")
