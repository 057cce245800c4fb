"""DuckDB statements of the availability operators (default window).

Written in the plain shape of the computation, independent of the Spark
plan: three interval joins stacked with UNION ALL, and one ranked pick per
cutoff and band.
"""

from wattscore.config import BANDS, CUTOFFS, INTRADAY_CUTOFF_HOURS
from wattscore.functions.sqltext import with_ctes
from wattscore.operators.unpack_sql import AVAILABILITY_HOURS_CTE, AVAILABILITY_SLOTS_CTE

_cutoffs = [
    "day + to_milliseconds(lat_ms - offset_ms - 86400000) AS da_1",
    "day + to_milliseconds(lat_ms - offset_ms) AS da_2",
] + [
    f"day + to_milliseconds({(k + 24 * (b - 1)) * 3600000} - offset_ms) AS i{k}_{b}"
    for k in INTRADAY_CUTOFF_HOURS for b in BANDS
]

SPINE_CTE = ("spine", f"""
SELECT group_id, meter_id, day, hour_ts AS ts,
       hour(hour_ts + to_minutes(slot_minutes)) AS hour, offset_ms, lat_ms,
       {', '.join(_cutoffs)}
FROM avail_hours WHERE meter_id >= 0
""")

ENVELOPES_CTE = ("envelopes", """
SELECT e.event_id, e.series_id, s.meter_id, e.value, e.valid_from, e.valid_to, e.ref_from, e.ref_to,
       r.min_start, r.max_end, e.modified
FROM availability_event e
JOIN series_definition s ON s.series_id = e.series_id AND s.series_type = 11
LEFT JOIN (
  SELECT series_id, ref_from, ref_to, min(valid_from) AS min_start, max(valid_to) AS max_end
  FROM availability_event GROUP BY series_id, ref_from, ref_to
) r ON r.series_id = e.series_id AND r.ref_from = e.ref_from AND r.ref_to = e.ref_to
""")

MATCHES_CTE = ("matches", """
SELECT sp.*, v.event_id, v.value, v.modified, 'lead_in' AS rule
FROM spine sp JOIN envelopes v ON v.meter_id = sp.meter_id AND sp.ts >= v.ref_from AND sp.ts < v.min_start
UNION ALL
SELECT sp.*, v.event_id, v.value, v.modified, 'tail' AS rule
FROM spine sp JOIN envelopes v ON v.meter_id = sp.meter_id AND sp.ts > v.max_end AND sp.ts <= v.ref_to
UNION ALL
SELECT sp.*, v.event_id, v.value, v.modified, 'body' AS rule
FROM spine sp JOIN envelopes v ON v.meter_id = sp.meter_id AND sp.ts >= v.valid_from AND sp.ts <= v.valid_to
""")


def as_of_cte(cutoff: str, band: int) -> tuple[str, str]:
    view = f"{cutoff}_{band}"
    low, high = BANDS[band]
    return (f"asof_{view}", f"""
SELECT group_id, ts, avg(value) AS value, max(offset_ms) / 3600000.0 AS offset_h, max(hour) AS hour
FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, meter_id, ts
                               ORDER BY epoch_us(modified) // 1000000 DESC, event_id DESC,
                                        offset_ms DESC NULLS LAST, hour DESC NULLS LAST) AS rn
  FROM matches
  WHERE modified IS NOT NULL AND epoch_us(modified) // 1000000 <= epoch_us({view}) // 1000000
) WHERE rn = 1
GROUP BY group_id, ts
HAVING max(hour) + max(offset_ms) / 3600000.0 BETWEEN {low} AND {high}
""")


ACTUAL_AVAILABILITY_CTE = ("actual", """
SELECT group_id, hour_ts AS ts, avg(value) AS value FROM avail_slots WHERE value IS NOT NULL GROUP BY ALL
""")

_view_ctes = [as_of_cte(c, b) for c in CUTOFFS for b in BANDS]
_union_ctes = [
    (f"view_{c}", f"SELECT * FROM asof_{c}_1 UNION ALL SELECT * FROM asof_{c}_2") for c in CUTOFFS
]

BY_HORIZON_CTE = ("by_horizon", """
SELECT a.group_id, a.ts,
  a.value AS availability_da,
  CASE WHEN L >= 12 AND L < 24 THEN v12.value ELSE a.value END AS availability_i2,
  CASE WHEN L >= 8 AND L < 16 THEN v8.value WHEN L >= 16 AND L < 24 THEN v16.value
       ELSE a.value END AS availability_i3,
  CASE WHEN L >= 6 AND L < 12 THEN v6.value WHEN L >= 12 AND L < 18 THEN v12.value
       WHEN L >= 18 AND L < 24 THEN v18.value ELSE a.value END AS availability_i4,
  act.value AS availability_actual
FROM (SELECT *, hour + offset_h AS L FROM view_da) a
LEFT JOIN view_i6 v6 ON v6.group_id = a.group_id AND v6.ts = a.ts
LEFT JOIN view_i8 v8 ON v8.group_id = a.group_id AND v8.ts = a.ts
LEFT JOIN view_i12 v12 ON v12.group_id = a.group_id AND v12.ts = a.ts
LEFT JOIN view_i16 v16 ON v16.group_id = a.group_id AND v16.ts = a.ts
LEFT JOIN view_i18 v18 ON v18.group_id = a.group_id AND v18.ts = a.ts
LEFT JOIN actual act ON act.group_id = a.group_id AND act.ts = a.ts
""")

AVAILABILITY_CTES = (
    [AVAILABILITY_HOURS_CTE, AVAILABILITY_SLOTS_CTE, SPINE_CTE, ENVELOPES_CTE, MATCHES_CTE]
    + _view_ctes + _union_ctes + [ACTUAL_AVAILABILITY_CTE, BY_HORIZON_CTE]
)

CUTOFF_CALENDAR_SQL = with_ctes([AVAILABILITY_HOURS_CTE, SPINE_CTE], "SELECT * FROM spine")
EVENT_ENVELOPES_SQL = with_ctes([ENVELOPES_CTE], "SELECT * FROM envelopes")
MATCH_EVENTS_SQL = with_ctes(
    [AVAILABILITY_HOURS_CTE, SPINE_CTE, ENVELOPES_CTE, MATCHES_CTE],
    "SELECT group_id, meter_id, ts, hour, offset_ms, event_id, value, modified, rule FROM matches")
AVAILABILITY_AS_OF_DA_1_SQL = with_ctes(
    [AVAILABILITY_HOURS_CTE, SPINE_CTE, ENVELOPES_CTE, MATCHES_CTE, as_of_cte("da", 1)],
    "SELECT group_id, ts, value, offset_h, hour FROM asof_da_1")
ACTUAL_AVAILABILITY_SQL = with_ctes(
    [AVAILABILITY_HOURS_CTE, AVAILABILITY_SLOTS_CTE, ACTUAL_AVAILABILITY_CTE], "SELECT * FROM actual")
AVAILABILITY_BY_HORIZON_SQL = with_ctes(AVAILABILITY_CTES, "SELECT * FROM by_horizon")
