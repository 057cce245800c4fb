"""Column expressions shared by the operators; all are built-in Spark functions."""

from wattscore.functions.time import (
    add_hours,
    add_millis,
    add_minutes,
    epoch_micros,
    epoch_seconds,
    hour_bucket,
    hour_bucket_start,
    ts_literal,
)
from wattscore.functions.numeric import cap_at, fill_nan_null, safe_ratio

__all__ = [
    "add_hours",
    "add_millis",
    "add_minutes",
    "cap_at",
    "epoch_micros",
    "epoch_seconds",
    "fill_nan_null",
    "hour_bucket",
    "hour_bucket_start",
    "safe_ratio",
    "ts_literal",
]
