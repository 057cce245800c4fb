"""DuckDB statements of the data-quality checks (brute force where the Spark
plan is clever, so the two are independent)."""

from wattscore.functions.sqltext import with_ctes
from wattscore.operators.assets_sql import METERED_CTES


def _verdict(source: str, has_step: bool) -> str:
    step = ""
    if has_step:
        step = """
    WHEN slot_minutes IS NULL OR slot_minutes NOT IN (15, 30, 60) THEN 'no_step'
    WHEN len(list_filter(hours, lambda h: h.slots IS NULL OR len(h.slots) <> 60 // slot_minutes)) > 0
      THEN 'slot_count'"""
    return f"""
SELECT '{source}' AS source, doc_id, CASE
    WHEN meter_id < 0 THEN 'virtual_meter'
    WHEN hours IS NULL OR len(hours) = 0 THEN 'no_hours'
    WHEN len(hours) NOT IN (23, 24, 25) THEN 'hour_count'{step}
    WHEN coalesce(len(list_filter(hours, lambda h:
           len(list_filter(h.slots, lambda s: s.value IS NOT NULL)) > 0)), 0) = 0 THEN 'no_values'
  END AS reason
FROM {source}"""


VALIDATE_DAY_DOCUMENTS_SQL = f"""
SELECT source, doc_id, reason IS NULL AS valid, reason FROM (
{_verdict('planned_doc', True)}
UNION ALL
{_verdict('raw_series_doc', True)}
UNION ALL
{_verdict('metered_doc', False)}
)"""

_latest = "list_max(flatten(list_transform(hours, lambda h: list_transform(h.slots, lambda s: s.modified))))"

LATEST_DOCUMENT_PER_KEY_SQL = f"""
SELECT source, meter_id, series_type, day, doc_id, documents FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY source, meter_id, series_type, day) AS documents
  FROM (
    SELECT 'planned_doc' AS source, meter_id, series_type, day, doc_id, {_latest} AS latest FROM planned_doc
    UNION ALL
    SELECT 'raw_series_doc', meter_id, series_type, day, doc_id, {_latest} FROM raw_series_doc
  )
  WINDOW w AS (PARTITION BY source, meter_id, series_type, day ORDER BY latest DESC NULLS LAST, doc_id DESC)
) WHERE rn = 1"""

LATEST_METERED_DOCUMENT_SQL = """
SELECT meter_id, day, doc_id, last_modified, documents FROM (
  SELECT meter_id, day, doc_id, last_modified,
         row_number() OVER (PARTITION BY meter_id, day ORDER BY last_modified DESC NULLS LAST, doc_id DESC) AS rn,
         count(*) OVER (PARTITION BY meter_id, day) AS documents
  FROM metered_doc
) WHERE rn = 1"""

LATE_METERED_DOCUMENTS_SQL = """
SELECT doc_id, meter_id, day, last_modified,
       (epoch_us(last_modified) - epoch_us(day + INTERVAL 24 HOUR)) / 3600000000.0 AS delay_hours
FROM metered_doc
WHERE last_modified IS NOT NULL
  AND (epoch_us(last_modified) - epoch_us(day + INTERVAL 24 HOUR)) / 3600000000.0 > 48"""

_all_docs = """
SELECT 'planned_doc' AS source, doc_id, meter_id, group_id FROM planned_doc
UNION ALL SELECT 'raw_series_doc', doc_id, meter_id, group_id FROM raw_series_doc
UNION ALL SELECT 'metered_doc', doc_id, meter_id, group_id FROM metered_doc"""

ORPHAN_DOCUMENTS_SQL = f"""
SELECT d.source, d.doc_id, d.meter_id, d.group_id FROM ({_all_docs}) d
WHERE d.meter_id >= 0 AND NOT EXISTS (SELECT 1 FROM meter m WHERE m.meter_id = d.meter_id)"""

GROUP_MISMATCH_DOCUMENTS_SQL = f"""
SELECT d.source, d.doc_id, d.meter_id, d.group_id, m.group_id AS meter_group_id
FROM ({_all_docs}) d JOIN meter m ON m.meter_id = d.meter_id
WHERE m.group_id IS NOT NULL AND m.group_id <> d.group_id"""

OVERLAPPING_VALIDITY_SQL = """
WITH v AS (
  SELECT row_number() OVER () AS rid, meter_id, valid_from, valid_to FROM meter_validity
  WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL
)
SELECT a.meter_id, greatest(a.valid_from, b.valid_from) AS overlap_from,
       least(a.valid_to, b.valid_to) AS overlap_to
FROM v a JOIN v b ON a.meter_id = b.meter_id AND a.rid < b.rid
WHERE greatest(a.valid_from, b.valid_from) < least(a.valid_to, b.valid_to)"""

METER_VALIDITY_INTERVALS_SQL = """
WITH v AS (SELECT meter_id, valid_from, valid_to FROM meter_validity WHERE valid_from IS NOT NULL),
starts AS (
  SELECT DISTINCT a.meter_id, a.valid_from AS s FROM v a
  WHERE NOT EXISTS (SELECT 1 FROM v q WHERE q.meter_id = a.meter_id AND q.valid_from < a.valid_from
                    AND (q.valid_to IS NULL OR q.valid_to >= a.valid_from))
),
ends AS (
  SELECT DISTINCT a.meter_id, a.valid_to AS e FROM v a
  WHERE a.valid_to IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM v q WHERE q.meter_id = a.meter_id AND q.valid_from <= a.valid_to
                    AND (q.valid_to IS NULL OR q.valid_to > a.valid_to))
)
SELECT s.meter_id, s.s AS valid_from,
       (SELECT min(e.e) FROM ends e WHERE e.meter_id = s.meter_id AND e.e > s.s) AS valid_to
FROM starts s"""

MISSING_METERED_HOURS_SQL = with_ctes(METERED_CTES, """
SELECT DISTINCT group_id, ts FROM forecast
WHERE forecast_type IN (3, 6) AND ts BETWEEN {start} AND {end}
  AND NOT EXISTS (SELECT 1 FROM metered_output m WHERE m.group_id = forecast.group_id AND m.ts = forecast.ts)""")

DUPLICATE_FORECASTS_SQL = """
SELECT group_id, ts, provider_id, forecast_type, count(*) AS copies,
       count(DISTINCT [baf, da, i2, i3, i4]::VARCHAR) > 1 AS conflicting
FROM forecast GROUP BY group_id, ts, provider_id, forecast_type HAVING count(*) >= 2"""

EVENT_QUALITY_ISSUES_SQL = """
SELECT event_id, issues FROM (
  SELECT e.event_id, list_filter([
    CASE WHEN s.series_id IS NULL THEN 'unknown_series' END,
    CASE WHEN e.valid_to < e.valid_from THEN 'inverted' END,
    CASE WHEN e.valid_to IS NULL THEN 'open_validity' END,
    CASE WHEN e.ref_from IS NULL OR e.ref_to IS NULL THEN 'no_reference' END,
    CASE WHEN e.valid_from < e.ref_from OR e.valid_to > e.ref_to THEN 'outside_reference' END,
    CASE WHEN e.value IS NULL THEN 'null_value' END,
    CASE WHEN e.value < 0 OR e.value > 100 THEN 'value_range' END,
    CASE WHEN e.modified IS NULL THEN 'no_modified' END,
    CASE WHEN e.created > e.modified THEN 'created_after_modified' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM availability_event e LEFT JOIN (SELECT DISTINCT series_id FROM series_definition) s
    ON s.series_id = e.series_id
) WHERE len(issues) > 0"""

REVISION_TIES_SQL = """
SELECT series_id, date_trunc('second', modified) AS modified_second, count(*) AS revisions,
       count(DISTINCT value) AS distinct_values, min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM availability_event WHERE modified IS NOT NULL
GROUP BY series_id, date_trunc('second', modified) HAVING count(*) >= 2"""

REVISION_CHURN_SQL = """
SELECT series_id, CAST(modified AS DATE) AS day, count(*) AS revisions, min(modified) AS first_modified,
       max(modified) AS last_modified,
       count(DISTINCT CASE WHEN valid_from IS NOT NULL AND valid_to IS NOT NULL
                           THEN valid_from::VARCHAR || '/' || valid_to::VARCHAR END) AS distinct_intervals
FROM availability_event WHERE modified IS NOT NULL
GROUP BY series_id, CAST(modified AS DATE)"""

HEAVY_REVISION_SERIES_SQL = """
SELECT series_id, count(*) AS revisions FROM availability_event GROUP BY series_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM availability_event)"""

QUALITY_SQL = {
    "validate_day_documents": VALIDATE_DAY_DOCUMENTS_SQL,
    "latest_document_per_key": LATEST_DOCUMENT_PER_KEY_SQL,
    "latest_metered_document": LATEST_METERED_DOCUMENT_SQL,
    "late_metered_documents": LATE_METERED_DOCUMENTS_SQL,
    "orphan_documents": ORPHAN_DOCUMENTS_SQL,
    "group_mismatch_documents": GROUP_MISMATCH_DOCUMENTS_SQL,
    "overlapping_validity": OVERLAPPING_VALIDITY_SQL,
    "meter_validity_intervals": METER_VALIDITY_INTERVALS_SQL,
    "missing_metered_hours": MISSING_METERED_HOURS_SQL,
    "duplicate_forecasts": DUPLICATE_FORECASTS_SQL,
    "event_quality_issues": EVENT_QUALITY_ISSUES_SQL,
    "revision_ties": REVISION_TIES_SQL,
    "revision_churn": REVISION_CHURN_SQL,
    "heavy_revision_series": HEAVY_REVISION_SERIES_SQL,
}
