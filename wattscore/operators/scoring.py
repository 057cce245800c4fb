"""Forecast adjustment, grid-limit capping and error scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscore.config import (
    ADJUSTED_HORIZONS,
    DEFAULT_WINDOW,
    FORECAST_P50,
    FORECAST_P50_ADJUSTED,
    FULL_AVAILABILITY,
    HORIZONS,
    NO_LIMIT,
    RunWindow,
)
from wattscore.functions.numeric import cap_at, fill_nan_null, safe_ratio
from wattscore.functions.time import ts_literal
from wattscore.sources.schemas import REPORT_COLUMNS

FORECAST_COLUMNS = ("group_id", "ts", "provider_id", "forecast_type", "baf", "da", "i2", "i3", "i4")
AVAILABILITY_COLUMNS = ("availability_actual", "availability_da", "availability_i2",
                        "availability_i3", "availability_i4")


def forecast_window(forecast: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Forecast rows with ``start <= ts <= end``, all types, duplicates kept."""
    return forecast.where(
        (F.col("ts") >= ts_literal(window.start)) & (F.col("ts") <= ts_literal(window.end))
    ).select(*FORECAST_COLUMNS)


def adjust_forecasts(forecasts: DataFrame, availability: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scale P50 forecasts (type 3) by the availability known at each horizon
    and pass already-adjusted P50 forecasts (type 6) through.

    ``availability`` is ``availability_by_horizon``; missing or NaN
    availability counts as 100 %.  A null scaled value falls back to the raw
    forecast.  Other forecast types are dropped.  ``keep`` names columns of
    ``forecasts`` that stay as they are, such as the raw values.
    """
    rows = forecasts.where(F.col("forecast_type").isin(FORECAST_P50, FORECAST_P50_ADJUSTED)).join(
        availability, ["group_id", "ts"], "left_outer")
    rows = rows.select(
        *[c for c in rows.columns if c not in AVAILABILITY_COLUMNS],
        *[fill_nan_null(c, FULL_AVAILABILITY).alias(c) for c in AVAILABILITY_COLUMNS],
    )
    scaled = F.col("forecast_type") == FORECAST_P50
    out = []
    for h in ADJUSTED_HORIZONS:
        raw = F.col(h)
        value = F.when(scaled, raw * F.col(f"availability_{h}") / F.lit(100.0)).otherwise(raw)
        out.append(F.coalesce(value, raw).alias(f"forecast_{h}"))
    return rows.select(
        "group_id", "ts", "provider_id", "forecast_type",
        F.col("baf").alias("forecast_baf"),
        *out,
        *AVAILABILITY_COLUMNS,
        *keep,
    )


def cap_forecasts(adjusted: DataFrame, limits: DataFrame) -> DataFrame:
    """Cap the four adjusted horizons at the group-hour grid limit.

    ``limits`` is ``grid_limit``.  A missing (or NaN) limit caps at the
    largest double, so only a NaN forecast changes there; ``grid_limit``
    reports the matched limit or null.  ``forecast_baf`` is never capped.
    """
    rows = adjusted.join(limits, ["group_id", "ts"], "left_outer")
    cap = fill_nan_null("grid_limit", NO_LIMIT)
    return rows.select(
        "group_id", "ts", "provider_id", "forecast_type", "forecast_baf",
        *[cap_at(f"forecast_{h}", cap).alias(f"forecast_{h}") for h in ADJUSTED_HORIZONS],
        *AVAILABILITY_COLUMNS,
        "grid_limit",
    )


def forecast_errors(capped: DataFrame, metered: DataFrame, capacity: DataFrame) -> DataFrame:
    """Signed, absolute and capacity-relative error of five horizons.

    Only group-hours with metered output are scored (inner match); a null or
    NaN metered value counts 0 and a zero or missing capacity gives a null
    relative error.
    """
    rows = capped.join(metered, ["group_id", "ts"], "inner").join(capacity, ["group_id", "ts"], "left_outer")
    rows = rows.withColumn("metered", fill_nan_null("metered", 0.0))
    cols = {}
    for h in HORIZONS:
        err = F.col(f"forecast_{h}") - F.col("metered")
        cols[f"error_{h}"] = err
        cols[f"abs_error_{h}"] = F.abs(err)
        cols[f"cap_error_{h}"] = safe_ratio(err, F.col("capacity"))
    rows = rows.withColumns(cols)
    return rows.select(*REPORT_COLUMNS)
