"""DuckDB statements of the report-level queries (default parameters)."""

from wattscore.functions.sqltext import with_ctes
from wattscore.operators.scoring_sql import REPORT_CTES
from wattscore.sources.schemas import REPORT_COLUMNS

STAGE_COUNTS_SQL = with_ctes(REPORT_CTES, """
SELECT 'forecast' AS stage, count(*) AS row_count FROM forecast_window
UNION ALL SELECT 'availability', count(*) FROM by_horizon
UNION ALL SELECT 'adjusted', count(*) FROM adjusted
UNION ALL SELECT 'capped', count(*) FROM capped
UNION ALL SELECT 'report', count(*) FROM report""")

REPORT_PREVIEW_SQL = with_ctes(REPORT_CTES, f"""
SELECT * FROM report ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in REPORT_COLUMNS)} LIMIT 10""")

REPORT_EXPORT_BY_DAY_SQL = with_ctes(REPORT_CTES, "SELECT *, CAST(ts AS DATE) AS day FROM report")

_measures = "row(" + ", ".join(REPORT_COLUMNS[4:]) + ")::VARCHAR"

REPORT_RESTATEMENT_DIFF_SQL = with_ctes(REPORT_CTES + [
    ("old_side", f"""
SELECT group_id, ts, provider_id, forecast_type, count(*) AS n, max(metered) AS mx,
       list_sort(list_distinct(list({_measures}))) AS s
FROM accuracy_published WHERE ts BETWEEN {{start}} AND {{end}}
GROUP BY group_id, ts, provider_id, forecast_type"""),
    ("new_side", f"""
SELECT group_id, ts, provider_id, forecast_type, count(*) AS n, max(metered) AS mx,
       list_sort(list_distinct(list({_measures}))) AS s
FROM report GROUP BY group_id, ts, provider_id, forecast_type"""),
], """
SELECT coalesce(o.group_id, n.group_id) AS group_id, coalesce(o.ts, n.ts) AS ts,
       coalesce(o.provider_id, n.provider_id) AS provider_id, coalesce(o.forecast_type, n.forecast_type) AS forecast_type,
       CASE WHEN o.n IS NULL THEN 'added' WHEN n.n IS NULL THEN 'removed'
            WHEN o.s = n.s THEN 'same' ELSE 'changed' END AS change,
       coalesce(o.n, 0) AS old_rows, coalesce(n.n, 0) AS new_rows, o.mx AS old_metered, n.mx AS new_metered
FROM old_side o FULL OUTER JOIN new_side n
  ON o.group_id = n.group_id AND o.ts = n.ts AND o.provider_id = n.provider_id AND o.forecast_type = n.forecast_type""")
