"""DuckDB statements of the plan history and the outages."""

from wattscore.functions.sqltext import with_ctes
from wattscore.operators.analytics_sql import METER_PLAN_CTE
from wattscore.operators.unpack_sql import CAPACITY_SLOTS_CTE

PLAN_HISTORY_SQL = with_ctes([], """
SELECT meter_id, ts, modified AS known_from, lead(modified) OVER (PARTITION BY meter_id, ts ORDER BY modified) AS known_to, value, event_id
FROM (
  SELECT s.meter_id, h.ts, e.modified, e.value, e.event_id,
         row_number() OVER (PARTITION BY s.meter_id, h.ts, e.modified ORDER BY e.event_id DESC) AS rn
  FROM availability_event e
  JOIN series_definition s ON s.series_id = e.series_id AND s.series_type = 11 AND s.meter_id IS NOT NULL
  JOIN (SELECT unnest(generate_series({start}, {end}, INTERVAL 1 HOUR)) AS ts) h ON h.ts BETWEEN e.valid_from AND e.valid_to
  WHERE e.modified IS NOT NULL
) WHERE rn = 1""")

OUTAGE_COMPLIANCE_SQL = with_ctes([
    (METER_PLAN_CTE[0], METER_PLAN_CTE[1].replace("{as_of}", "TIMESTAMP '9999-12-31 23:59:59'")), CAPACITY_SLOTS_CTE,
    ("output", """
SELECT meter_id, ts, sum(value) AS output FROM (
  SELECT meter_id, day + to_hours(h - 1) AS ts, unnest(hours[h].slots).value AS value
  FROM (SELECT meter_id, day, hours, unnest(generate_series(1, len(hours))) AS h
        FROM metered_doc QUALIFY row_number() OVER (PARTITION BY meter_id, day ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1)
) WHERE isfinite(value) GROUP BY ALL"""),
    ("capacity", "SELECT meter_id, hour_ts AS ts, max(value) AS capacity FROM capacity_slots WHERE isfinite(value) GROUP BY ALL"),
    ("hours", """
SELECT p.meter_id, p.ts, p.value, o.output, o.output - c.capacity * p.value / 100 AS beyond,
       p.ts - to_hours(row_number() OVER (PARTITION BY p.meter_id ORDER BY p.ts)) AS stretch
FROM meter_plan p LEFT JOIN output o ON o.meter_id = p.meter_id AND o.ts = p.ts LEFT JOIN capacity c ON c.meter_id = p.meter_id AND c.ts = p.ts
WHERE p.value < 100"""),
], """
SELECT meter_id, min(ts) AS started, max(ts) + INTERVAL 1 HOUR AS ended, min(value) AS lowest_value, count(beyond) AS measured_hours,
       count(*) FILTER (beyond > 0) AS breach_hours, coalesce(sum(beyond) FILTER (beyond > 0), 0.0) AS excess
FROM hours GROUP BY meter_id, stretch""")
