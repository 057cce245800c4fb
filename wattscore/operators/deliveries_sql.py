"""DuckDB statements of the forecasts as known at each cutoff."""

from wattscore.functions.sqltext import with_ctes

KNOWN_CTE = ("known", """
SELECT * EXCLUDE (rn, delivery_id) FROM (
  SELECT d.group_id, d.ts, d.provider_id, d.forecast_type, c.horizon, c.cutoff, d.delivered, d.value, d.delivery_id,
         row_number() OVER (PARTITION BY d.group_id, d.ts, d.provider_id, d.forecast_type, c.horizon
                            ORDER BY d.delivered DESC, d.delivery_id DESC) AS rn
  FROM forecast_delivery d
  JOIN (
    SELECT group_id, ts, h.horizon,
           CASE h.horizon WHEN 'baf' THEN ts WHEN 'da' THEN day_ahead
           ELSE CASE WHEN ts < midnight + to_hours(24 // h.parts) THEN day_ahead
                ELSE midnight + to_hours(((epoch_us(ts) - epoch_us(midnight)) // (86400000000 // h.parts) * (24 // h.parts))::BIGINT) END END AS cutoff
    FROM (
      SELECT group_id, ts, midnight, midnight - INTERVAL 24 HOUR + to_milliseconds(lat) AS day_ahead
      FROM (
        SELECT k.group_id, k.ts, p.lat, date_trunc('day', k.ts + to_milliseconds(p.o)) - to_milliseconds(p.o) AS midnight
        FROM (SELECT DISTINCT group_id, ts FROM forecast_delivery WHERE ts BETWEEN {start} AND {end}) k
        JOIN (SELECT group_id, day::DATE AS date, max(utc_offset_ms) AS o, max(day_ahead_ms) AS lat
              FROM planned_doc WHERE series_type = 9 AND meter_id >= 0 GROUP BY ALL) p
          ON p.group_id = k.group_id AND p.date = k.ts::DATE AND p.o IS NOT NULL AND p.lat IS NOT NULL))
    CROSS JOIN (VALUES ('baf', 1), ('da', 1), ('i2', 2), ('i3', 3), ('i4', 4)) h(horizon, parts)
  ) c ON c.group_id = d.group_id AND c.ts = d.ts AND d.delivered <= c.cutoff
) WHERE rn = 1
""")
#: Takes the place of the forecast table in statements of the report.
KNOWN_FORECAST_CTE = ("forecast", "SELECT group_id, ts, provider_id, forecast_type, " + ", ".join(
    f"max(value) FILTER (horizon = '{h}') AS {h}" for h in ("baf", "da", "i2", "i3", "i4")) + " FROM known GROUP BY ALL")

FORECAST_AS_KNOWN_SQL = with_ctes([KNOWN_CTE], "SELECT group_id, ts, provider_id, forecast_type, horizon, cutoff, delivered, value FROM known")
