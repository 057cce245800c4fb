"""DuckDB statements of the comparisons of scored forecasts."""

from wattscore.functions.sqltext import with_ctes
from wattscore.operators.scoring_sql import AS_KNOWN_CTES, REPORT_CTES, all_metered

_ADJUSTED = ("da", "i2", "i3", "i4")
_ALL = ("baf", *_ADJUSTED)

# Repeated forecasts can't be told apart after the scaling, so the raw values are carried through it here.
_carried = {
    "adjusted": lambda body: body.replace("baf AS forecast_baf,", "baf AS forecast_baf, da, i2, i3, i4,"),
    "capped": lambda body: body.replace("forecast_baf,", "forecast_baf, da, i2, i3, i4, " + ", ".join(f"forecast_{h} AS scaled_{h}" for h in _ADJUSTED) + ",", 1),
}
ERROR_ATTRIBUTION_SQL = with_ctes(
    [(name, _carried.get(name, str)(body)) for name, body in REPORT_CTES if name not in ("errors", "report")] + [("cases", " UNION ALL ".join(f"""
SELECT c.group_id, c.provider_id, c.forecast_type, '{h}' AS horizon, c.{h} AS raw, c.scaled_{h} AS scaled, c.forecast_{h} AS capped,
       CASE WHEN m.metered IS NULL OR isnan(m.metered) THEN 0.0 ELSE m.metered END AS m
FROM capped c JOIN metered_output m ON m.group_id = c.group_id AND m.ts = c.ts""" for h in _ADJUSTED))], """
SELECT group_id, provider_id, forecast_type, horizon, count(*) AS n, avg(abs(raw - m)) AS raw_mae, avg(abs(scaled - m) - abs(raw - m)) AS availability_effect,
       avg(abs(capped - m) - abs(scaled - m)) AS cap_effect, avg(abs(capped - m)) AS final_mae
FROM cases WHERE isfinite(raw) AND isfinite(scaled) AND isfinite(capped) AND isfinite(m) GROUP BY ALL""")

PERSISTENCE_SKILL_SQL = with_ctes(all_metered(AS_KNOWN_CTES) + [("cases", " UNION ALL ".join(f"""
SELECT r.group_id, r.provider_id, r.forecast_type, '{h}' AS horizon, abs(r.forecast_{h} - r.metered) AS e, abs(b.metered - r.metered) AS b
FROM report r JOIN metered_output b ON b.group_id = r.group_id AND b.ts = r.ts - INTERVAL 48 HOUR
WHERE isfinite(r.forecast_{h}) AND isfinite(b.metered)""" for h in _ALL))], """
SELECT group_id, provider_id, forecast_type, horizon, count(*) AS n, avg(e) AS mae, avg(b) AS benchmark_mae, 1 - avg(e) / nullif(avg(b), 0) AS skill
FROM cases GROUP BY ALL""")

FORECAST_BANDS_SQL = with_ctes(all_metered(REPORT_CTES) + [
    ("scored", "SELECT row_number() OVER () AS id, * FROM report WHERE abs(error_da) < 1e300"),
    ("ranked", """
SELECT s.id, h.error_da AS past, row_number() OVER (PARTITION BY s.id ORDER BY h.error_da) AS k, count(*) OVER (PARTITION BY s.id) AS n
FROM scored s JOIN scored h ON h.group_id = s.group_id AND h.provider_id IS NOT DISTINCT FROM s.provider_id AND h.forecast_type = s.forecast_type
 AND hour(h.ts) = hour(s.ts) AND h.ts BETWEEN s.ts - INTERVAL 29 DAY AND s.ts - INTERVAL 2 DAY"""),
    ("bands", """
SELECT id, n, max(past) FILTER (k = (n + 9) // 10) AS low, max(past) FILTER (k = (9 * n + 9) // 10) AS high FROM ranked WHERE n >= 10 GROUP BY id, n"""),
], """
SELECT group_id, ts, provider_id, forecast_type, forecast_da, metered, n AS history, forecast_da - high AS lower, forecast_da - low AS upper,
       low <= error_da AND error_da <= high AS inside
FROM scored JOIN bands USING (id)""")

_trim = lambda name: f"lower(regexp_replace({name}, '^\\s+|\\s+$', '', 'g'))"
PORTFOLIO_NETTING_SQL = with_ctes(all_metered(REPORT_CTES) + [
    ("cases", "SELECT group_id, ts, provider_id, forecast_type, horizon, avg(error) AS error FROM (" + " UNION ALL ".join(
        f"SELECT group_id, ts, provider_id, forecast_type, '{h}' AS horizon, error_{h} AS error FROM report WHERE abs(error_{h}) < 1e300" for h in _ALL)
     + ") GROUP BY ALL"),
    ("labels", f"""
SELECT DISTINCT group_id, 'country' AS level, {_trim('country')} AS portfolio FROM meter WHERE status IN (1, 2, 4) AND {_trim('country')} != ''
UNION ALL SELECT DISTINCT group_id, 'client', {_trim('client')} FROM meter WHERE status IN (1, 2, 4) AND {_trim('client')} != ''
UNION ALL SELECT DISTINCT group_id, 'all', 'all' FROM cases"""),
    ("hours", """
SELECT level, portfolio, provider_id, forecast_type, horizon, ts, sum(abs(error)) AS gross, abs(sum(error)) AS net
FROM cases JOIN labels USING (group_id) GROUP BY ALL"""),
], """
SELECT level, portfolio, provider_id, forecast_type, horizon, count(*) AS hours, sum(gross) AS gross, sum(net) AS net, sum(net) / nullif(sum(gross), 0) AS net_share
FROM hours GROUP BY ALL""")
