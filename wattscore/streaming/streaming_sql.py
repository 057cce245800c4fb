"""DuckDB statements of the streaming jobs' final state (all input processed)."""

from wattscore.functions.sqltext import with_ctes
from wattscore.operators.analytics_sql import METER_PLAN_CTE
from wattscore.operators.assets_sql import METERED_OUTPUT_SQL
from wattscore.operators.quality_sql import VALIDATE_DAY_DOCUMENTS_SQL

STREAM_METERED_OUTPUT_SQL = METERED_OUTPUT_SQL
STREAM_DOCUMENT_VALIDATION_SQL = VALIDATE_DAY_DOCUMENTS_SQL
STREAM_LATEST_PLAN_SQL = with_ctes(
    [(METER_PLAN_CTE[0], METER_PLAN_CTE[1].replace("{as_of}", "TIMESTAMP '9999-12-31 23:59:59'"))],
    "SELECT * FROM meter_plan")
