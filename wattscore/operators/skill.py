"""What makes forecasts good or bad: comparisons that build on the scored forecasts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattscore.config import ACTIVE_STATUSES, ADJUSTED_HORIZONS, FORECAST_P50, HORIZONS, NO_LIMIT
from wattscore.functions.numeric import cap_at, fill_nan_null, finite
from wattscore.functions.time import MICROS_PER_HOUR, add_hours, epoch_micros, ts_literal
from wattscore.operators.analytics import client_key, horizon_rows

#: Errors from here on come from missing forecasts that were capped at the largest number.
HUGE_ERROR = 1e300
#: Products of smaller errors can be summed as they are.
_SQUARABLE = 1e140
_SUMS = ("train_sum", "train_huge", "test_sum", "test_huge")
_DAY = 24 * MICROS_PER_HOUR


def error_attribution(adjusted: DataFrame, limits: DataFrame, metered: DataFrame) -> DataFrame:
    """How far availability scaling and the grid cap bring forecasts closer to metered output.

    ``adjusted`` are the scaled forecasts with the raw values kept beside
    them, so each error before and after a step belongs to one row.  The mean
    errors ``raw_mae`` and ``final_mae`` differ by the two effects, which are
    negative where the step helps.  Cases in which one of the values is
    missing or not finite are left out.
    """
    cap = fill_nan_null("grid_limit", NO_LIMIT)
    steps = F.array(*[F.struct(
        F.lit(h).alias("horizon"), F.col(h).alias("raw"), F.col(f"forecast_{h}").alias("scaled"), cap_at(f"forecast_{h}", cap).alias("capped"))
        for h in ADJUSTED_HORIZONS])
    rows = adjusted.join(metered, ["group_id", "ts"], "inner").join(limits, ["group_id", "ts"], "left_outer").select(
        "group_id", "provider_id", "forecast_type", fill_nan_null("metered", 0.0).alias("metered"), F.inline(steps))
    error = lambda name: F.abs(F.col(name) - F.col("metered"))
    return rows.where(finite("metered") & finite("raw") & finite("scaled") & finite("capped")).groupBy(
        "group_id", "provider_id", "forecast_type", "horizon").agg(
        F.count("*").alias("n"), F.avg(error("raw")).alias("raw_mae"), F.avg(error("scaled") - error("raw")).alias("availability_effect"),
        F.avg(error("capped") - error("scaled")).alias("cap_effect"), F.avg(error("capped")).alias("final_mae"))


def persistence_skill(report: DataFrame, metered: DataFrame, hours: int = 48) -> DataFrame:
    """Every provider against the group's own output some hours earlier.

    Both are judged over the same hours: those with a forecast and an earlier
    output.  ``skill`` is positive where the provider is better, and null if
    the earlier output was always right.
    """
    earlier = metered.select("group_id", add_hours("ts", hours).alias("ts"), F.col("metered").alias("benchmark"))
    rows = horizon_rows(report, "group_id", "ts", "provider_id", "forecast_type", "metered").where(finite("forecast"))
    rows = rows.join(earlier.where(finite("benchmark")), ["group_id", "ts"])
    means = rows.groupBy("group_id", "provider_id", "forecast_type", "horizon").agg(
        F.count("*").alias("n"), F.avg("abs_error").alias("mae"), F.avg(F.abs(F.col("benchmark") - F.col("metered"))).alias("benchmark_mae"))
    return means.withColumn("skill", 1 - F.try_divide("mae", "benchmark_mae"))


def forecast_combination(report: DataFrame, split="2025-04-01 00:00:00") -> DataFrame:
    """Each group's providers weighted into one day-ahead forecast, and all compared on later hours.

    The weights are at least 0, sum to 1 and give the least squared error over
    the hours before ``split``; ``rmse`` and ``combined_rmse`` are taken over
    the hours from then on.  Only hours with a forecast of every provider
    count, and groups without such hours on both sides are left out.

    As the weights sum to 1, the combined error is the weighted sum of the
    providers' errors.  So sums of error products, small matrices for each
    group, are all that the weights and the errors are computed from.  A
    missing forecast that was capped at the largest number is a forecast too;
    products of such errors are summed apart, in a unit that can hold them.
    """
    # A power of two keeps the mean exact and its sum in range.
    mean = F.avg(F.col("forecast_da") * F.lit(2.0 ** -64)) * F.lit(2.0 ** 64)
    error = F.greatest(F.least(mean - F.max("metered"), F.lit(NO_LIMIT)), F.lit(-NO_LIMIT))
    rows = report.where((F.col("forecast_type") == FORECAST_P50) & F.col("provider_id").isNotNull() & finite("forecast_da")).groupBy(
        "group_id", "ts", "provider_id").agg(error.alias("error"))
    hours = rows.groupBy("group_id", "ts").agg(F.sort_array(F.collect_list(F.struct("provider_id", "error"))).alias("errors"))
    providers = hours.groupBy("group_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("errors.provider_id")))).alias("providers"))
    whole = hours.join(providers, "group_id").where(F.size("errors") == F.size("providers"))
    usual = lambda x: F.when(F.abs(x["error"]) < _SQUARABLE, x["error"]).otherwise(0.0)
    huge = lambda x: F.when(F.abs(x["error"]) < _SQUARABLE, 0.0).otherwise(x["error"] / HUGE_ERROR)
    products = F.flatten(F.transform("errors", lambda a, i: F.transform("errors", lambda b, j: F.struct(
        i.alias("i"), j.alias("j"), (usual(a) * usual(b)).alias("product"), (huge(a) * huge(b)).alias("huge")))))
    early = F.col("ts") < ts_literal(split)
    sums = whole.select("group_id", "providers", early.alias("early"), F.inline(products)).groupBy("group_id", "providers", "i", "j").agg(
        *[f(F.when(side, F.col(column))).alias(f"{name}_{what}") for name, side in (("train", F.col("early")), ("test", ~F.col("early")))
          for what, f, column in (("sum", F.sum, "product"), ("huge", F.sum, "huge"), ("hours", F.count, "product"))])
    matrices = sums.where("train_hours > 0 and test_hours > 0").groupBy("group_id", "providers", "train_hours", "test_hours").agg(
        F.sort_array(F.collect_list(F.struct("i", "j", *_SUMS))).alias("cells"))
    return matrices.select("group_id", "providers", "train_hours", "test_hours", *[f"cells.{name}" for name in _SUMS]).mapInPandas(
        _weigh, "group_id long, provider_id int, train_hours long, test_hours long, weight double, rmse double, combined_rmse double")


def least_squares_weights(products: np.ndarray) -> np.ndarray:
    """Weights of at least 0 that sum to 1 and minimise ``w @ products @ w``.

    Starts from the best single provider, takes in the one that promises most,
    and drops those that would get a negative weight.
    """
    scale = np.trace(products) or 1.0
    matrix, count = products / scale, len(products)
    weights = np.zeros(count)
    weights[np.argmin(np.diag(matrix))] = 1.0
    for _ in range(50 * count):
        slopes = matrix @ weights
        enters = np.argmin(slopes)
        if slopes[enters] > weights @ slopes - 1e-14:
            break
        used = np.union1d(np.flatnonzero(weights), [enters])
        while True:
            bordered = np.block([[matrix[np.ix_(used, used)], np.ones((len(used), 1))], [np.ones((1, len(used))), np.zeros((1, 1))]])
            best = np.linalg.lstsq(bordered, np.r_[np.zeros(len(used)), 1.0], rcond=1e-14)[0][:-1]
            if (best > 0).all():
                weights[:] = 0
                weights[used] = best
                break
            # As far towards the best weights as none turns negative; the first to reach 0 leaves.
            now, falls = weights[used], best <= 0
            reach = np.where(falls, now / np.where(falls, np.maximum(now - best, 1e-300), 1), np.inf)
            weights[used] = now + min(1.0, reach.min()) * (best - now)
            leaves = np.argmin(reach)
            weights[used[leaves]] = 0
            used = np.delete(used, leaves)
    return weights / weights.sum()


def combination_weights(usual: np.ndarray, huge: np.ndarray) -> np.ndarray:
    """The weights when some errors are so large that no other counts beside them.

    Such an error makes no difference in an hour where all providers have it.
    Those without any other share the weight, by their usual errors.
    """
    spared = np.isclose(np.diag(huge), huge.min(), rtol=1e-9)
    if not spared.any():
        return least_squares_weights(huge)
    weights = np.zeros(len(usual))
    weights[spared] = least_squares_weights(usual[np.ix_(spared, spared)])
    return weights


def _weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for groups in batches:
        for group in groups.itertuples():
            count = len(group.providers)
            train, train_huge, test, test_huge = (np.reshape(np.asarray(getattr(group, name), float), (count, count)) for name in _SUMS)
            weights = combination_weights(train, train_huge)
            root = lambda usual, huge: np.hypot(np.sqrt(np.maximum(usual, 0) / group.test_hours), HUGE_ERROR * np.sqrt(np.maximum(huge, 0) / group.test_hours))
            yield pd.DataFrame({
                "group_id": group.group_id, "provider_id": group.providers, "train_hours": group.train_hours, "test_hours": group.test_hours,
                "weight": weights, "rmse": root(np.diag(test), np.diag(test_huge)),
                "combined_rmse": root(weights @ test @ weights, weights @ test_huge @ weights)})


def forecast_bands(report: DataFrame, least: int = 10) -> DataFrame:
    """The range that output should keep to four times out of five, for every day-ahead forecast.

    It comes from the errors of the same provider, type and hour of the day 2
    to 29 days earlier: nine tenths of them lie at or below ``high`` and one
    tenth at or below ``low``.  Forecasts with fewer than ``least`` such
    errors have no range and are left out.
    """
    at = epoch_micros("ts")
    rows = report.where(F.abs("error_da") < HUGE_ERROR).select(
        "group_id", "ts", "provider_id", "forecast_type", "forecast_da", "metered", "error_da", at.alias("at"))
    # A key has one row a day, so the history is short, however many hours there are.
    earlier = Window.partitionBy("group_id", "provider_id", "forecast_type", F.hour("ts")).orderBy("at").rangeBetween(-29 * _DAY, -2 * _DAY)
    known = rows.withColumn("errors", F.sort_array(F.collect_list("error_da").over(earlier))).withColumn("history", F.size("errors").cast("long")).where(
        F.col("history") >= least)
    at_rank = lambda tenths: F.element_at("errors", F.ceil(F.col("history") * tenths / 10).cast("int"))
    return known.withColumn("low", at_rank(1)).withColumn("high", at_rank(9)).select(
        "group_id", "ts", "provider_id", "forecast_type", "forecast_da", "metered", "history",
        (F.col("forecast_da") - F.col("high")).alias("lower"), (F.col("forecast_da") - F.col("low")).alias("upper"),
        F.col("error_da").between(F.col("low"), F.col("high")).alias("inside"))


def portfolio_netting(report: DataFrame, meter: DataFrame) -> DataFrame:
    """How much of the groups' errors cancel out when their output is balanced together.

    Portfolios are all groups, and those with an active meter of one country
    or client.  ``gross`` sums the errors of the groups by themselves,
    ``net`` those of the whole portfolio in each hour.
    """
    active = meter.where(F.col("status").isin(*ACTIVE_STATUSES))
    labels = active.select("group_id", F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), client_key(level).alias("portfolio")) for level in ("country", "client")]))).where(
        F.col("portfolio").isNotNull() & (F.col("portfolio") != "")).distinct()
    names = labels.groupBy("group_id").agg(F.collect_list(F.struct("level", "portfolio")).alias("portfolios"))
    # One row holds all horizons, and the rows of an hour meet before they are spread over portfolios.
    errors = report.groupBy("group_id", "ts", "provider_id", "forecast_type").agg(
        *[F.avg(F.when(F.abs(f"error_{h}") < HUGE_ERROR, F.col(f"error_{h}"))).alias(h) for h in HORIZONS]).repartition("ts")
    every = F.array(F.struct(F.lit("all").alias("level"), F.lit("all").alias("portfolio")))
    # A row per group is little beside its hours.
    placed = errors.join(F.broadcast(names), "group_id", "left").select(
        "ts", "provider_id", "forecast_type", *HORIZONS, F.inline(F.concat(every, F.coalesce("portfolios", F.array().cast(
            "array<struct<level:string,portfolio:string>>")))))
    key = ["level", "portfolio", "provider_id", "forecast_type"]
    hours = placed.groupBy(*key, "ts").agg(*[
        F.struct(F.sum(F.abs(h)).alias("gross"), F.abs(F.sum(h)).alias("net")).alias(h) for h in HORIZONS])
    sums = hours.groupBy(*key).agg(*[F.struct(
        F.lit(h).alias("horizon"), F.count(f"{h}.gross").alias("hours"), F.sum(f"{h}.gross").alias("gross"), F.sum(f"{h}.net").alias("net")).alias(h)
        for h in HORIZONS])
    return sums.select(*key, F.inline(F.array(*HORIZONS))).where("hours > 0").withColumn("net_share", F.try_divide("net", "gross"))
