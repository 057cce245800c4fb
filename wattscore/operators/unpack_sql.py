"""DuckDB statements of the document unpacking operators (default window)."""

from wattscore.functions.sqltext import with_ctes

AVAILABILITY_HOURS_CTE = ("avail_hours", """
SELECT d.group_id, d.meter_id, d.day, d.slot_minutes, d.day_ahead_ms AS lat_ms,
       d.utc_offset_ms AS offset_ms, x.h, d.day + to_hours(x.h) AS hour_ts,
       d.hours[x.h + 1].slots AS slots
FROM planned_doc d, LATERAL (SELECT unnest(range(len(d.hours))) AS h) x
WHERE d.series_type = 9 AND d.day BETWEEN {start} AND {end}
""")

AVAILABILITY_SLOTS_CTE = ("avail_slots", """
SELECT a.group_id, a.meter_id, a.hour_ts,
       a.hour_ts + to_minutes(y.k * a.slot_minutes) AS ts,
       a.slots[y.k + 1].value AS value
FROM avail_hours a, LATERAL (SELECT unnest(range(len(a.slots))) AS k) y
""")

CAPACITY_SLOTS_CTE = ("capacity_slots", """
SELECT g.group_id, g.meter_id, g.series_type, g.hour_ts,
       g.hour_ts + to_minutes(y.k * g.slot_minutes) AS ts,
       g.slots[y.k + 1].value AS value
FROM (
  SELECT d.group_id, d.meter_id, d.series_type, d.slot_minutes,
         d.day + to_hours(x.h) AS hour_ts, d.hours[x.h + 1].slots AS slots
  FROM raw_series_doc d, LATERAL (SELECT unnest(range(len(d.hours))) AS h) x
  WHERE d.series_type = 16 AND d.meter_id >= 0 AND d.day BETWEEN {start} AND {end}
) g, LATERAL (SELECT unnest(range(len(g.slots))) AS k) y
WHERE g.hour_ts + to_minutes(y.k * g.slot_minutes) IS NOT NULL
""")

GRID_SLOTS_CTE = ("grid_slots", """
SELECT g.group_id, g.meter_id, g.hour_ts,
       g.hour_ts + to_milliseconds(CAST(round(y.k * 3600000.0 / len(g.slots)) AS BIGINT)) AS ts,
       g.slots[y.k + 1].value AS value, g.slots[y.k + 1].modified AS modified
FROM (
  SELECT d.group_id, d.meter_id, d.day + to_hours(x.h) AS hour_ts, d.hours[x.h + 1].slots AS slots
  FROM planned_doc d, LATERAL (SELECT unnest(range(len(d.hours))) AS h) x
  WHERE d.series_type = 10 AND d.meter_id >= 0 AND d.day BETWEEN {start} AND {end}
) g, LATERAL (SELECT unnest(range(len(g.slots))) AS k) y
""")

METERED_READINGS_CTE = ("metered_readings", """
SELECT g.group_id, g.meter_id, g.day + to_hours(g.h + y.k) AS ts, g.slots[y.k + 1].value AS value
FROM (
  SELECT d.group_id, d.meter_id, d.day, x.h, d.hours[x.h + 1].slots AS slots
  FROM metered_doc d, LATERAL (SELECT unnest(range(len(d.hours))) AS h) x
  WHERE d.last_modified >= {since} AND d.meter_id >= 0
) g, LATERAL (SELECT unnest(range(len(g.slots))) AS k) y
WHERE g.slots[y.k + 1].value IS NOT NULL
""")

UNPACK_AVAILABILITY_SLOTS_SQL = with_ctes(
    [AVAILABILITY_HOURS_CTE, AVAILABILITY_SLOTS_CTE],
    "SELECT group_id, meter_id, hour_ts, ts, value FROM avail_slots WHERE value IS NOT NULL")
UNPACK_CAPACITY_SLOTS_SQL = with_ctes(
    [CAPACITY_SLOTS_CTE], "SELECT group_id, meter_id, series_type, hour_ts, ts, value FROM capacity_slots")
UNPACK_GRID_LIMIT_SLOTS_SQL = with_ctes(
    [GRID_SLOTS_CTE], "SELECT group_id, meter_id, hour_ts, ts, value, modified FROM grid_slots")
UNPACK_METERED_READINGS_SQL = with_ctes(
    [METERED_READINGS_CTE], "SELECT group_id, meter_id, ts, value FROM metered_readings")
