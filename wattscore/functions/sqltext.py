"""Assemble DuckDB SQL texts that state what a query returns.

The operators keep a plain-SQL statement of their result next to their
code; tests run it in DuckDB over the same Parquet tables and compare.
"""

from __future__ import annotations

from wattscore.config import DEFAULT_AS_OF, DEFAULT_WINDOW


def ts_sql(value) -> str:
    return f"TIMESTAMP '{str(value).replace('T', ' ')}'"


PARAMS = {
    "start": ts_sql(DEFAULT_WINDOW.start),
    "end": ts_sql(DEFAULT_WINDOW.end),
    "since": ts_sql(DEFAULT_WINDOW.since),
    "as_of": ts_sql(DEFAULT_AS_OF),
}


def with_ctes(ctes: list[tuple[str, str]], final: str) -> str:
    """``WITH name AS (body), ... final`` with default run parameters filled in."""
    seen, parts = set(), []
    for name, body in ctes:
        if name in seen:
            continue
        seen.add(name)
        parts.append(f"{name} AS (\n{body.strip()}\n)")
    text = ("WITH " + ",\n".join(parts) + "\n" if parts else "") + final.strip()
    for key, value in PARAMS.items():
        text = text.replace("{" + key + "}", value)
    return text
