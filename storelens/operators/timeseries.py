"""Per-series window features, position splits, future frames and trailing-mean forecasts.

A series is one (store_id, category) pair ordered by date; offsets count rows,
not days, so a series that misses days keeps row semantics. All windows of one
job share the same partitioning and ordering, so Spark plans one shuffle and one
sort for all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import calendar
from storelens.operators.ordering import global_positions

SERIES = ["store_id", "category"]


def series_window(keys=SERIES, order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def lag_features(df: DataFrame, target: str, lags=(1, 7, 14, 28), keys=SERIES, order: str = "date") -> dict:
    w = series_window(keys, order)
    return {f"{target}_lag_{n}": F.lag(target, n).over(w) for n in lags}


def rolling_features(df: DataFrame, target: str, windows=(7, 14, 30), keys=SERIES, order: str = "date",
                     aggs=("mean", "std")) -> dict:
    """Statistics over the ``w`` rows ending at the current one (partial frames allowed).

    ``std`` is the population deviation (0 for one value); nulls are ignored.
    Custom reducers can be passed as ``(name, Column -> Column)`` pairs.
    """
    funcs = {"mean": F.avg, "std": F.stddev_pop, "max": F.max, "min": F.min}
    out = {}
    for w in windows:
        frame = series_window(keys, order).rowsBetween(1 - w, 0)
        for a in aggs:
            name, fn = (a, funcs[a]) if isinstance(a, str) else a
            out[f"{target}_roll_{w}_{name}"] = fn(target).over(frame)
    return out


def trailing_features(df: DataFrame, target: str, windows=(7, 14, 30), keys=SERIES, order: str = "date") -> dict:
    """Mean and sample deviation of the up to ``w`` rows before the current one."""
    out = {}
    for w in windows:
        frame = series_window(keys, order).rowsBetween(-w, -1)
        out[f"prev_mean_{w}"] = F.avg(target).over(frame)
        out[f"prev_std_{w}"] = F.stddev_samp(target).over(frame)
    return out


def trailing_forecast(sales: DataFrame, target: str = "total_sales", window: int = 7) -> DataFrame:
    """The mean of the previous ``window`` rows of each series as the forecast.

    Rows with a null forecast or null truth are left out.
    """
    frame = series_window().rowsBetween(-window, -1)
    return (sales.withColumn("forecast", F.avg(target).over(frame))
            .where(F.col("forecast").isNotNull() & F.col(target).isNotNull()))


def split_by_position(df: DataFrame, test: float = 0.2, validation: float = 0.1,
                      order=("date", "store_id", "category")) -> DataFrame:
    """train / validation / test by row position in date order (ties by the other keys).

    Positions come from per-date counts and a row number inside each date, so no
    task sorts the whole table.
    """
    train_share = round(1 - test - validation, 12)
    cut_share = round(1 - test, 12)
    pos = global_positions(df, F.col(order[0]), [F.col(c) for c in order])
    n = pos.agg(F.count(F.lit(1)).alias("_n"))
    return pos.crossJoin(F.broadcast(n)).withColumn(
        "split",
        F.when(F.col("position") < F.floor(F.col("_n") * F.lit(train_share)), "train")
        .when(F.col("position") < F.floor(F.col("_n") * F.lit(cut_share)), "validation")
        .otherwise("test")).drop("_n")


def future_frame(sales: DataFrame, horizon: int = 7,
                 carry=("weather", "promotion", "dominant_age_group", "special_event")) -> DataFrame:
    """Every series extended by ``horizon`` days after the table's last date.

    Carried columns come from each series' latest row; calendar fields are
    recomputed for the new days.
    """
    if not 1 <= horizon <= 90:
        raise ValueError("horizon must be within 1..90")
    last = sales.agg(F.max("date").alias("_last"))
    latest = sales.groupBy(*SERIES).agg(F.max_by(F.struct(*carry), F.col("date")).alias("_row"))
    days = latest.crossJoin(F.broadcast(last)).select(
        *SERIES, "_row", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("date"))
    return days.select(
        "date", *SERIES, *[F.col(f"_row.{c}").alias(c) for c in carry],
        calendar.weekday0("date").alias("day_of_week"), F.month("date").alias("month"),
        calendar.is_weekend("date").alias("is_weekend"))


def spread_bounds(forecasts: DataFrame, col: str = "forecast", z: float = 1.96,
                  relative: float = 0.1) -> DataFrame:
    """Bounds at z times the population deviation of all forecasts, and +/- a relative share."""
    s = forecasts.agg(F.stddev_pop(col).alias("_s"))
    return forecasts.crossJoin(F.broadcast(s)).select(
        "*", (F.col(col) - z * F.col("_s")).alias("lower"), (F.col(col) + z * F.col("_s")).alias("upper"),
        (F.col(col) * (1 - relative)).alias("relative_lower"),
        (F.col(col) * (1 + relative)).alias("relative_upper")).drop("_s")


def forecast_report(scored: DataFrame, truth: str = "total_sales") -> DataFrame:
    """Per-date sums of actual and forecast, plus per-weekday means of those daily sums."""
    daily = scored.groupBy("date").agg(F.sum(truth).alias("actual"), F.sum("forecast").alias("forecast"))
    weekly = daily.groupBy(calendar.weekday0("date").alias("weekday")).agg(
        F.avg("actual").alias("actual"), F.avg("forecast").alias("forecast"))
    return (daily.select("date", F.lit(None).cast("int").alias("weekday"), "actual", "forecast")
            .unionByName(weekly.select(F.lit(None).cast("date").alias("date"), "weekday", "actual", "forecast")))


def errors_by_period(scored: DataFrame, truth: str = "total_sales", pred: str = "forecast") -> DataFrame:
    """n, MAE, MSE and RMSE by month of year and by weekday, from one aggregate."""
    e = F.col(pred) - F.col(truth)
    periods = F.array(F.struct(F.lit("month").alias("period"), F.month("date").alias("value")),
                      F.struct(F.lit("weekday").alias("period"), calendar.weekday0("date").alias("value")))
    agg = (scored.select(F.inline(periods), e.alias("_e")).groupBy("period", "value")
           .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs("_e")).alias("mae"), F.avg(F.col("_e") * F.col("_e"))
                .alias("mse")))
    return agg.select("period", F.col("value").cast("int"), "n", "mae", "mse", F.sqrt("mse").alias("rmse"))


def month_sin(d):
    return F.sin(F.month(d) * F.lit(2 * math.pi / 12))
