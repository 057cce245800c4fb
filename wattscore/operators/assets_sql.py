"""DuckDB statements of the asset operators (default window and since)."""

from wattscore.functions.sqltext import with_ctes
from wattscore.operators.unpack_sql import CAPACITY_SLOTS_CTE, GRID_SLOTS_CTE, METERED_READINGS_CTE

METER_CAPACITY_CTE = ("meter_capacity", """
SELECT group_id, meter_id, series_type, hour_ts AS ts, max(value) AS value
FROM capacity_slots GROUP BY group_id, meter_id, series_type, hour_ts
""")

GROUP_CAPACITY_CTE = ("group_capacity", """
SELECT c.group_id, c.ts, sum(c.value) AS capacity
FROM meter_capacity c JOIN meter_validity v
  ON v.meter_id = c.meter_id AND c.ts >= v.valid_from AND c.ts < v.valid_to
GROUP BY c.group_id, c.ts
""")

GRID_LIMIT_CTE = ("grid_limit", """
SELECT group_id, hour_ts AS ts, coalesce(sum(value), 0.0) AS grid_limit FROM grid_slots GROUP BY ALL
""")

ACTIVE_READINGS_CTE = ("active_readings", """
SELECT r.* FROM metered_readings r
WHERE r.meter_id IN (SELECT meter_id FROM meter WHERE status IN (1, 2, 4))
""")

METERED_OUTPUT_CTE = ("metered_output", """
SELECT group_id, ts, sum(value) AS metered FROM active_readings GROUP BY group_id, ts
""")

METERED_CTES = [METERED_READINGS_CTE, ACTIVE_READINGS_CTE, METERED_OUTPUT_CTE]

ACTIVE_METERS_SQL = "SELECT meter_id, group_id, status FROM meter WHERE status IN (1, 2, 4) AND meter_id >= 0"
GROUP_ATTRIBUTES_SQL = """
SELECT DISTINCT group_id, country || '|' AS country, client || '|' AS client, meter_class || '|' AS meter_class
FROM meter WHERE status IN (1, 2, 4)
"""
METER_CAPACITY_HOURLY_SQL = with_ctes([CAPACITY_SLOTS_CTE, METER_CAPACITY_CTE], "SELECT * FROM meter_capacity")
GROUP_CAPACITY_SQL = with_ctes(
    [CAPACITY_SLOTS_CTE, METER_CAPACITY_CTE, GROUP_CAPACITY_CTE], "SELECT * FROM group_capacity")
GRID_LIMIT_SQL = with_ctes([GRID_SLOTS_CTE, GRID_LIMIT_CTE], "SELECT * FROM grid_limit")
METERED_OUTPUT_SQL = with_ctes(METERED_CTES, "SELECT * FROM metered_output")
METER_HOURLY_OUTPUT_SQL = with_ctes(
    [METERED_READINGS_CTE, ACTIVE_READINGS_CTE],
    "SELECT group_id, meter_id, ts, sum(value) AS metered FROM active_readings GROUP BY ALL")
