"""DuckDB statements of the completeness and settlement of metered output."""

from wattscore.functions.sqltext import with_ctes
from wattscore.operators.scoring_sql import all_metered
from wattscore.operators.unpack_sql import CAPACITY_SLOTS_CTE, METERED_READINGS_CTE

METERED_COMPLETENESS_SQL = with_ctes([CAPACITY_SLOTS_CTE, *all_metered([METERED_READINGS_CTE]), ("expected", """
SELECT DISTINCT m.group_id, m.meter_id, h.ts
FROM meter m JOIN meter_validity v ON v.meter_id = m.meter_id
JOIN (SELECT unnest(generate_series({start}, {end}, INTERVAL 1 HOUR)) AS ts) h ON v.valid_from <= h.ts AND h.ts < v.valid_to
WHERE m.status IN (1, 2, 4) AND m.meter_id >= 0 AND m.group_id IS NOT NULL""")], """
SELECT e.group_id, e.ts, count(*) AS expected_meters, count(r.meter_id) AS reporting_meters, sum(coalesce(c.value, 0.0)) AS expected_capacity,
       coalesce(sum(coalesce(c.value, 0.0)) FILTER (r.meter_id IS NOT NULL), 0.0) AS reporting_capacity,
       coalesce(sum(coalesce(c.value, 0.0)) FILTER (r.meter_id IS NOT NULL), 0.0) / nullif(sum(coalesce(c.value, 0.0)), 0) AS share
FROM expected e
LEFT JOIN (SELECT meter_id, hour_ts, max(value) AS value FROM capacity_slots WHERE NOT isnan(value) GROUP BY ALL) c ON c.meter_id = e.meter_id AND c.hour_ts = e.ts
LEFT JOIN (SELECT DISTINCT meter_id, ts FROM metered_readings WHERE NOT isnan(value)) r ON r.meter_id = e.meter_id AND r.ts = e.ts
GROUP BY e.group_id, e.ts""")

METERED_SETTLEMENT_SQL = with_ctes([
    ("docs", """
SELECT m.group_id, d.meter_id, d.day, d.doc_id, d.last_modified,
       coalesce(list_sum(list_filter(flatten(list_transform(d.hours, lambda h: list_transform(h.slots, lambda s: s.value))), lambda v: isfinite(v))), 0.0) AS energy
FROM metered_doc d JOIN meter m ON m.meter_id = d.meter_id AND m.status IN (1, 2, 4) AND m.meter_id >= 0 AND m.group_id IS NOT NULL"""),
    ("final", """
SELECT group_id, day, count(*) AS meters, sum(energy) AS output FROM (
  SELECT * FROM docs QUALIFY row_number() OVER (PARTITION BY meter_id, day ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1) GROUP BY ALL"""),
    ("totals", """
SELECT group_id, day, seen, sum(energy) AS total FROM (
  SELECT t.group_id, t.day, t.seen, d.energy
  FROM (SELECT DISTINCT group_id, day, last_modified AS seen FROM docs WHERE last_modified IS NOT NULL) t
  JOIN docs d ON d.group_id = t.group_id AND d.day = t.day AND (d.last_modified IS NULL OR d.last_modified <= t.seen)
  QUALIFY row_number() OVER (PARTITION BY t.group_id, t.day, t.seen, d.meter_id ORDER BY d.last_modified DESC NULLS LAST, d.doc_id DESC) = 1) GROUP BY ALL"""),
    ("judged", """
SELECT t.*, abs(t.total - f.output) > 0.01 * abs(f.output) AS far FROM totals t JOIN final f ON f.group_id = t.group_id AND f.day = t.day"""),
], """
SELECT f.group_id, f.day, f.meters, f.output, CASE WHEN f.output != 0 THEN (
  SELECT min(j.seen) FROM judged j WHERE j.group_id = f.group_id AND j.day = f.day AND NOT EXISTS (
    SELECT 1 FROM judged k WHERE k.group_id = j.group_id AND k.day = j.day AND k.far AND k.seen >= j.seen)) END AS settled_at
FROM final f""")
