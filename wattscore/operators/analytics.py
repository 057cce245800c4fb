"""Analyses built on the accuracy report and the plan log.

Report-based analyses take the report DataFrame, so one report plan can
feed several of them.  Horizons are unpivoted with ``explode`` over a small
literal array, which stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattscore.config import (
    ACTIVE_STATUSES,
    ADJUSTED_HORIZONS,
    DEFAULT_AS_OF,
    DEFAULT_WINDOW,
    FORECAST_P50,
    HORIZONS,
    TYPE_AVAILABILITY_EVENT,
    RunWindow,
)
from wattscore.functions.numeric import paired_order
from wattscore.functions.time import MICROS_PER_HOUR, epoch_micros, floor_div, ts_literal
from wattscore.operators.unpack import unpack_metered_readings

INTRADAY = ("i2", "i3", "i4")


def horizon_rows(report: DataFrame, *keep: str) -> DataFrame:
    """Unpivot the report into one row per horizon with ``horizon``,
    ``error``, ``abs_error`` and ``cap_error``."""
    per_horizon = F.array(*[
        F.struct(
            F.lit(h).alias("horizon"),
            F.col(f"error_{h}").alias("error"),
            F.col(f"abs_error_{h}").alias("abs_error"),
            F.col(f"cap_error_{h}").alias("cap_error"),
            F.col(f"forecast_{h}").alias("forecast"),
        )
        for h in HORIZONS
    ])
    return report.select(*keep, F.explode(per_horizon).alias("x")).select(*keep, "x.*")


def provider_error_summary(report: DataFrame) -> DataFrame:
    """n, MAE, bias and RMSE per group, provider, forecast type and horizon."""
    rows = horizon_rows(report, "group_id", "provider_id", "forecast_type")
    err = F.col("error")
    return rows.groupBy("group_id", "provider_id", "forecast_type", "horizon").agg(
        F.count(err).alias("n"),
        F.avg(F.when(err.isNotNull(), F.col("abs_error"))).alias("mae"),
        F.avg(err).alias("bias"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def provider_ranking(summary: DataFrame) -> DataFrame:
    """Rank providers by MAE within group, forecast type and horizon; ties
    share a rank and NaN ranks last."""
    part = Window.partitionBy("group_id", "forecast_type", "horizon")
    return (
        summary.where(F.col("mae").isNotNull())
        .select(
            "group_id", "forecast_type", "horizon", "provider_id", "mae",
            F.rank().over(part.orderBy("mae")).cast("int").alias("rank"),
            F.count(F.lit(1)).over(part).cast("int").alias("providers"),
        )
    )


def daily_error_rollup(report: DataFrame) -> DataFrame:
    """Absolute error energy per UTC day and its ratio to metered energy."""
    rows = horizon_rows(report, "group_id", "ts", "provider_id", "forecast_type", "metered")
    scored = F.col("abs_error").isNotNull()
    return (
        rows.groupBy("group_id", F.to_date("ts").alias("day"), "provider_id", "forecast_type", "horizon")
        .agg(
            F.sum("abs_error").alias("abs_error_sum"),
            F.sum(F.when(scored, F.col("metered"))).alias("metered_sum"),
            F.count(F.when(scored, F.lit(1))).alias("hours"),
        )
        .select(
            "group_id", "day", "provider_id", "forecast_type", "horizon", "abs_error_sum", "metered_sum",
            F.try_divide("abs_error_sum", "metered_sum").alias("nmae"), "hours",
        )
    )


def client_key(col: str = "client") -> F.Column:
    """Client name trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def accuracy_by_client(report: DataFrame, meter: DataFrame) -> DataFrame:
    """MAE per client and horizon, matching client names regardless of case
    and surrounding blanks; a group with several clients counts for each."""
    clients = (
        meter.where(F.col("status").isin(*ACTIVE_STATUSES))
        .select("group_id", client_key().alias("client_key"))
        .where(F.col("client_key").isNotNull() & (F.col("client_key") != ""))
        .distinct()
    )
    rows = horizon_rows(report, "group_id").join(clients, "group_id", "inner")
    return rows.groupBy("client_key", "horizon").agg(
        F.count_distinct("group_id").alias("groups"),
        F.avg("abs_error").alias("mae"),
    )


def horizon_skill(summary: DataFrame) -> DataFrame:
    """Relative MAE improvement of each intraday horizon over day-ahead."""
    mae = lambda h: F.max(F.when(F.col("horizon") == h, F.col("mae")))
    wide = summary.groupBy("group_id", "provider_id", "forecast_type").agg(
        mae("da").alias("mae_da"), F.array(*[F.struct(F.lit(h).alias("horizon"), mae(h).alias("mae")) for h in INTRADAY])
        .alias("intraday"))
    return (
        wide.where((F.col("mae_da") > 0) & F.col("provider_id").isNotNull())
        .select("group_id", "provider_id", "forecast_type", "mae_da", F.inline("intraday"))
        .where(F.col("mae").isNotNull())
        .select("group_id", "provider_id", "forecast_type", "horizon",
                ((F.col("mae_da") - F.col("mae")) / F.col("mae_da")).alias("skill"))
    )


def capacity_factor_hourly(metered: DataFrame, capacity: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Metered output over valid installed capacity per group-hour."""
    in_window = (F.col("ts") >= ts_literal(window.start)) & (F.col("ts") <= ts_literal(window.end))
    return (
        metered.where(in_window).join(capacity.where(in_window & (F.col("capacity") > 0)), ["group_id", "ts"])
        .select("group_id", "ts", "metered", "capacity",
                (F.col("metered") / F.col("capacity")).alias("capacity_factor"))
    )


def grid_cap_loss(adjusted: DataFrame, limits: DataFrame) -> DataFrame:
    """Forecast energy removed by the grid-limit cap per group, UTC day,
    provider, forecast type and horizon.

    Capping is recomputed next to the adjusted values, so each capped row is
    paired with its own row before capping without a join.
    """
    from wattscore.config import NO_LIMIT
    from wattscore.functions.numeric import cap_at, fill_nan_null

    rows = adjusted.join(limits, ["group_id", "ts"], "left_outer")
    cap = fill_nan_null("grid_limit", NO_LIMIT)
    per_horizon = F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"forecast_{h}").alias("before"),
                 cap_at(f"forecast_{h}", cap).alias("after"))
        for h in ADJUSTED_HORIZONS
    ])
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    before, after = F.col("x.before"), F.col("x.after")
    loss = F.when(finite(before) & finite(after), before - after)
    return (
        rows.select("group_id", "ts", "provider_id", "forecast_type", F.explode(per_horizon).alias("x"))
        .select("group_id", F.to_date("ts").alias("day"), "provider_id", "forecast_type", "x.horizon",
                loss.alias("loss"))
        .groupBy("group_id", "day", "provider_id", "forecast_type", "horizon")
        .agg(F.sum("loss").alias("loss_sum"), F.count(F.when(F.col("loss") > 0, F.lit(1))).alias("capped_hours"))
    )


def planned_vs_actual_availability(availability: DataFrame) -> DataFrame:
    """Day-ahead planned availability against the stored actual one."""
    return (
        availability.where(F.col("availability_da").isNotNull() & F.col("availability_actual").isNotNull())
        .select("group_id", "ts", "availability_da", "availability_actual",
                (F.col("availability_da") - F.col("availability_actual")).alias("gap"))
        .withColumn("abs_gap", F.abs("gap"))
    )


def plan_candidates(availability_event: DataFrame, series_definition: DataFrame, as_of,
                    window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Revisions changed at or before ``as_of``, one row per whole hour of
    the window they cover (``hour`` counts hours since the epoch)."""
    defs = series_definition.where(F.col("series_type") == TYPE_AVAILABILITY_EVENT).select("series_id", "meter_id")
    events = availability_event.where(
        F.col("modified").isNotNull() & (F.col("modified") <= ts_literal(as_of))
        & F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull()
    ).join(defs, "series_id", "inner").where(F.col("meter_id").isNotNull())
    start_us = epoch_micros(F.greatest(F.col("valid_from"), ts_literal(window.start)))
    end_us = epoch_micros(F.least(F.col("valid_to"), ts_literal(window.end)))
    first = -floor_div(-start_us, MICROS_PER_HOUR)  # ceiling to a whole hour
    last = floor_div(end_us, MICROS_PER_HOUR)
    return events.select(
        "meter_id", "event_id", "value", "modified", first.alias("first"), last.alias("last")
    ).where(F.col("first") <= F.col("last"))


def _hour_ts(hour_col: str = "hour") -> F.Column:
    return F.timestamp_add("HOUR", F.col(hour_col), ts_literal("1970-01-01 00:00:00"))


def meter_plan_as_of(availability_event: DataFrame, series_definition: DataFrame, as_of=DEFAULT_AS_OF,
                     window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each meter's planned availability per whole hour as known at ``as_of``:
    among revisions covering the hour and changed at or before ``as_of``, the
    latest change wins, ties to the highest event_id (its value, even null).

    Revisions are exploded into the whole hours they cover inside the window.
    The pick per meter-hour is a hash aggregation, and a heavily revised
    series spreads over as many keys as it has hours.
    """
    cands = plan_candidates(availability_event, series_definition, as_of, window)
    ordered = cands.withColumn("order", paired_order(epoch_micros("modified"), F.col("event_id")))
    exploded = ordered.select(
        "meter_id", F.explode(F.sequence("first", "last")).alias("hour"), "order", "value", "event_id", "modified")
    return (
        exploded.groupBy("meter_id", "hour").agg(
            F.max_by("value", "order").alias("value"),
            F.max_by("event_id", "order").alias("event_id"),
            F.max_by("modified", "order").alias("modified"),
        )
        .select("meter_id", _hour_ts().alias("ts"), "value", "event_id", "modified")
    )


def latest_plan(availability_event: DataFrame, series_definition: DataFrame,
                window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Current plan per meter-hour with every revision counted, written with
    operators a streaming query supports (a ``max`` over a struct instead of
    a ranking window)."""
    cands = plan_candidates(availability_event, series_definition, "9999-12-31 23:59:59", window)
    exploded = cands.select(
        "meter_id", F.explode(F.sequence("first", "last")).alias("hour"),
        F.struct("modified", "event_id", "value").alias("rev"))
    return (
        exploded.groupBy("meter_id", "hour").agg(F.max("rev").alias("rev"))
        .select("meter_id", _hour_ts().alias("ts"), F.col("rev.value").alias("value"),
                F.col("rev.event_id").alias("event_id"), F.col("rev.modified").alias("modified"))
    )


def planned_unavailability(plan: DataFrame, meter: DataFrame) -> DataFrame:
    """Meter-hours planned below full availability, per group and UTC day."""
    groups = meter.where(F.col("group_id").isNotNull()).select("meter_id", "group_id")
    rows = plan.where(F.col("value").isNotNull() & (F.col("value") < 100)).join(groups, "meter_id", "inner")
    return rows.groupBy("group_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("meter_hours"),
        F.sum(F.lit(100.0) - F.col("value")).alias("lost_percent_hours"),
    )


def approx_error_quantiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of absolute error per
    provider, forecast type and horizon (rank error about ``n / accuracy``),
    with the exact row count."""
    rows = horizon_rows(report, "provider_id", "forecast_type").where(
        F.col("abs_error").isNotNull() & ~F.isnan("abs_error"))
    q = F.percentile_approx("abs_error", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("provider_id", "forecast_type", "horizon").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("provider_id", "forecast_type", "horizon", "n",
             F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_reporting_meters(metered_doc: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct meters with at least one reading per group and
    day (HyperLogLog++, relative standard deviation ``rsd``)."""
    has_value = F.exists("hours", lambda h: F.coalesce(
        F.exists(h["slots"], lambda s: s["value"].isNotNull()), F.lit(False)))
    return (
        metered_doc.where((F.col("meter_id") >= 0) & F.coalesce(has_value, F.lit(False)))
        .groupBy("group_id", F.to_date("day").alias("day"))
        .agg(F.approx_count_distinct("meter_id", rsd).alias("meters"))
    )


def forecast_bias_correction(report: DataFrame, split="2025-04-01 00:00:00") -> DataFrame:
    """Learn the mean day-ahead error per group, provider, type and UTC hour
    on rows before ``split`` and remove it from the rows from ``split`` on.

    The mean is taken over a window, so the report is evaluated once; a key
    holds one row per day.
    """
    ok = F.col("error_da").isNotNull() & ~F.isnan("error_da")
    rows = report.where(ok).select("group_id", "ts", "provider_id", "forecast_type", "metered", "forecast_da",
                                   "error_da", F.hour("ts").alias("hour"))
    key = ["group_id", "provider_id", "forecast_type", "hour"]
    before = F.when(F.col("ts") < ts_literal(split), F.col("error_da"))
    return (
        rows.where(F.col("provider_id").isNotNull())
        .withColumn("bias", F.avg(before).over(Window.partitionBy(*key)))
        .where((F.col("ts") >= ts_literal(split)) & F.col("bias").isNotNull())
        .select("group_id", "ts", "provider_id", "forecast_type", "bias",
                (F.col("forecast_da") - F.col("bias")).alias("corrected"), "metered")
        .withColumn("error", F.col("corrected") - F.col("metered"))
        .withColumn("abs_error", F.abs("error"))
        .drop("metered")
    )


def output_regression(report: DataFrame) -> DataFrame:
    """Least-squares fit of metered output on the best available forecast
    per group and provider (P50 type 3), with R²."""
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    rows = report.where((F.col("forecast_type") == FORECAST_P50) & finite("metered") & finite("forecast_baf"))
    x, y = F.col("forecast_baf"), F.col("metered")
    fit = rows.groupBy("group_id", "provider_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    ).where((F.col("n") >= 2) & (F.col("vx") > 0))
    slope = F.col("cxy") / F.col("vx")
    return fit.select(
        "group_id", "provider_id", "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def metered_hours(metered_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Output per meter and hour of the window, from every document whatever its change time."""
    in_window = (F.col("ts") >= ts_literal(window.start)) & (F.col("ts") <= ts_literal(window.end))
    return unpack_metered_readings(metered_doc, None).where(in_window).groupBy("group_id", "meter_id", "ts").agg(
        F.sum("value").alias("metered"))


def metered_anomaly_flags(readings: DataFrame, raw_series_doc: DataFrame, meter_validity: DataFrame,
                          forecast: DataFrame, window: RunWindow = DEFAULT_WINDOW, capacity_margin: float = 0.05,
                          outlier_mads: float = 6.0, forecast_factor: float = 3.0) -> DataFrame:
    """Flag implausible hourly metered readings of each meter.

    ``readings`` is ``metered_hours``; it is read several times, so pass a
    written table.  A meter-hour is flagged
    when its output is negative or not finite; exceeds the meter's valid
    installed capacity for that hour by more than ``capacity_margin``; has no
    valid capacity at all; lies more than ``outlier_mads`` scaled median
    absolute deviations from the meter's own median; or when its group's
    total for the hour exceeds ``forecast_factor`` times the largest P50
    best-available forecast of any provider.  Medians are approximate
    (``percentile_approx``), computed per meter with map-side merging, so a
    meter with a long history never lands whole in one task.
    """
    from wattscore.operators.assets import meter_capacity_hourly

    in_window = (F.col("ts") >= ts_literal(window.start)) & (F.col("ts") <= ts_literal(window.end))
    valid = meter_validity.where(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull()).select(
        F.col("meter_id").alias("v_meter"), "valid_from", "valid_to")
    cap = meter_capacity_hourly(raw_series_doc, window)
    cap = cap.join(valid, (cap["meter_id"] == valid["v_meter"]) & (cap["ts"] >= valid["valid_from"])
                   & (cap["ts"] < valid["valid_to"]), "left_semi")
    cap = cap.groupBy("meter_id", "ts").agg(F.max("value").alias("capacity"))

    finite = F.col("metered").isNotNull() & ~F.isnan("metered") & (F.abs("metered") < F.lit(float("inf")))
    history = readings.where(finite).groupBy("meter_id").agg(
        F.percentile_approx("metered", 0.5, 10_000).alias("median"))
    spread = (
        readings.where(finite).join(history, "meter_id")
        .groupBy("meter_id").agg(F.first("median").alias("median"),
                                 F.percentile_approx(F.abs(F.col("metered") - F.col("median")), 0.5, 10_000)
                                 .alias("mad"))
    )
    p50 = forecast.where(F.col("forecast_type").isin(3, 6) & in_window).groupBy("group_id", "ts").agg(
        F.max("baf").alias("max_baf"))
    # The group's output against its largest forecast, judged against the
    # group's usual ratio so that forecast scale does not matter.
    group_total = (
        readings.groupBy("group_id", "ts").agg(F.sum("metered").alias("group_metered"))
        .join(p50, ["group_id", "ts"], "inner")
        .withColumn("ratio", F.when(F.col("max_baf") > 0, F.col("group_metered") / F.col("max_baf")))
    )
    usual = group_total.where(F.col("ratio").isNotNull() & ~F.isnan("ratio")).groupBy("group_id").agg(
        F.percentile_approx("ratio", 0.5, 10_000).alias("usual_ratio"))
    group_total = group_total.join(usual, "group_id", "left_outer").select(
        "group_id", "ts", "ratio", "usual_ratio")

    rows = (
        readings.join(cap, ["meter_id", "ts"], "left_outer")
        .join(spread, "meter_id", "left_outer")
        .join(group_total, ["group_id", "ts"], "left_outer")
    )
    m = F.col("metered")
    checks = {
        "negative": m < 0,
        "not_finite": ~finite,
        "above_capacity": finite & (m > F.col("capacity") * (1 + capacity_margin)),
        "no_valid_capacity": F.col("capacity").isNull(),
        "history_outlier": finite & (F.col("mad") > 0)
        & (F.abs(m - F.col("median")) > F.lit(outlier_mads * 1.4826) * F.col("mad")),
        "above_group_forecast": (F.col("usual_ratio") > 0)
        & (F.col("ratio") > F.lit(forecast_factor) * F.col("usual_ratio")),
    }
    flags = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks.items()]),
                     lambda x: x.isNotNull())
    return rows.select("group_id", "meter_id", "ts", "metered", "capacity", flags.alias("flags")).where(
        F.size("flags") > 0)


def revision_lead_time(plan: DataFrame) -> DataFrame:
    """How long before each hour its final plan was known, per meter and UTC
    day: ``plan`` is a point-in-time plan taken after every revision
    (``meter_plan_as_of`` with a late instant).  Lead time is the hour start
    minus the winning revision's change time, in hours; a negative lead means
    the hour was re-planned after it had begun."""
    lead = (epoch_micros("ts") - epoch_micros("modified")) / F.lit(float(MICROS_PER_HOUR))
    return plan.select("meter_id", F.to_date("ts").alias("day"), lead.alias("lead")).groupBy("meter_id", "day").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("lead").alias("mean_lead_hours"),
        F.min("lead").alias("min_lead_hours"),
        F.count(F.when(F.col("lead") < 0, F.lit(1))).alias("late_hours"),
    )


def forecast_coverage(forecast: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Delivery completeness of forecasts per group, provider, type and UTC
    day of the window, days without a delivery included: distinct hours delivered against the whole hours of
    that day inside the window, repeated rows, and hours without a usable
    day-ahead value (null or NaN)."""
    from wattscore.operators.scoring import forecast_window

    rows = forecast_window(forecast, window).withColumn("day", F.to_date("ts"))
    key = ["group_id", "provider_id", "forecast_type"]
    days = F.sequence(F.to_date(ts_literal(window.start)), F.to_date(ts_literal(window.end)))
    expected = rows.select(*key).distinct().select(*key, F.explode(days).alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    first = F.greatest(day_start, ts_literal(window.start))
    last = F.least(F.timestamp_add("HOUR", F.lit(23), day_start), ts_literal(window.end))
    first_h = -floor_div(-epoch_micros(first), MICROS_PER_HOUR)
    last_h = floor_div(epoch_micros(last), MICROS_PER_HOUR)
    bad_da = F.col("da").isNull() | F.isnan("da")
    delivered = (
        rows.groupBy(*key, "day")
        .agg(
            F.count_distinct("ts").alias("delivered_hours"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.when(bad_da, F.col("ts"))).alias("no_day_ahead_hours"),
        )
    )
    return (
        expected.join(delivered, [*key, "day"], "left").fillna(0, ["delivered_hours", "rows", "no_day_ahead_hours"])
        .withColumn("expected_hours", (last_h - first_h + 1))
        .select("group_id", "provider_id", "forecast_type", "day", "expected_hours", "delivered_hours",
                (F.col("rows") - F.col("delivered_hours")).alias("repeated_rows"), "no_day_ahead_hours",
                (F.col("delivered_hours") / F.col("expected_hours")).alias("coverage"))
    )
