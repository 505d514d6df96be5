"""Forecasts of the coming week's demand from what earlier weeks tell."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from . import models
from .demand import series_window

LAGS = 4
#: All of them are known before the week starts.
INPUTS = [
    *[f"index_lag_{k}" for k in range(1, LAGS + 1)], *[f"count_lag_{k}" for k in range(1, LAGS + 1)], "index_mean_4", "index_mean_8", "count_mean_4",
    "index_mean_so_far", "index_sd_so_far", "count_mean_so_far", "weeks_so_far", "market_index", "week_sin", "week_cos",
]


def coming_week(indexed: DataFrame) -> DataFrame:
    """One row for each skill in the ISO week after the latest of the whole table, with nothing measured yet."""
    # A table with one row.
    latest = indexed.agg(F.max(F.struct("year", "week")).alias("w"))
    year, week = dates.add_iso_weeks("w.year", "w.week", F.lit(1))
    return indexed.select("skill").distinct().crossJoin(F.broadcast(latest.select(year.alias("year"), week.alias("week"))))


def past_features(indexed: DataFrame) -> DataFrame:
    """Weekly rows, and those of the coming week, with ``INPUTS`` from each skill's earlier rows and earlier weeks of the market.

    ``indexed`` has skill, year, week, vacancy_count and demand_index.  Nothing
    of a row's own week enters its inputs.  Adds previous_index, the index of
    the skill's row before (null for its first row).
    """
    rows = indexed.select("skill", "year", "week", "vacancy_count", "demand_index").unionByName(coming_week(indexed), allowMissingColumns=True)
    series = series_window("skill")
    last = lambda n: series.rowsBetween(-n, -1)
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each week, however many skills and postings there are.
    market = rows.groupBy("year", "week").agg(F.avg("demand_index").alias("mean_index")).select(
        "year", "week", F.lag("mean_index").over(Window.orderBy("year", "week")).alias("market_index")
    )
    angle = F.col("week") * (2 * math.pi / 52.18)
    return rows.join(F.broadcast(market), ["year", "week"]).withColumns({
        **{f"index_lag_{k}": F.lag("demand_index", k).over(series) for k in range(1, LAGS + 1)},
        **{f"count_lag_{k}": F.lag("vacancy_count", k).over(series) for k in range(1, LAGS + 1)},
        "index_mean_4": F.avg("demand_index").over(last(4)), "index_mean_8": F.avg("demand_index").over(last(8)),
        "count_mean_4": F.avg("vacancy_count").over(last(4)), "index_mean_so_far": F.avg("demand_index").over(earlier),
        "index_sd_so_far": F.stddev_samp("demand_index").over(earlier), "count_mean_so_far": F.avg("vacancy_count").over(earlier),
        "weeks_so_far": F.count("demand_index").over(earlier), "week_sin": F.sin(angle), "week_cos": F.cos(angle),
    }).withColumn("previous_index", F.col("index_lag_1"))


def _predict(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("predicted_index", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "prediction")))


def forecast_next_week(indexed: DataFrame, test_weeks: int = 4, model: str = "ridge"):
    """Forecasts for the coming week, the trial that says how good they are, and the fitted model.

    The trial refits as of ``test_weeks`` observed weeks ago and predicts the
    rows since.  Returns (forecasts, trial, model): forecasts has a row for each
    skill; trial is one row with test_mae and naive_mae, the error of repeating
    the index before, over rows that have one.
    """
    table = models.assemble(past_features(indexed), INPUTS).withColumn("label", F.col("demand_index")).checkpoint()
    measured = table.where("demand_index IS NOT NULL")
    known = measured.where("previous_index IS NOT NULL")
    latest = measured.select("year", "week").distinct().orderBy(F.desc("year"), F.desc("week")).limit(test_weeks).collect()
    if not latest:
        raise ValueError("there are no weeks to learn from")
    cut = F.struct(F.lit(latest[-1]["year"]).alias("year"), F.lit(latest[-1]["week"]).alias("week"))
    is_test = F.struct("year", "week") >= cut
    past = measured.where(~is_test)
    if past.isEmpty():
        raise ValueError(f"need more than {test_weeks} weeks")
    error = lambda column: F.avg(F.abs(F.col("demand_index") - F.col(column)))
    trial = _predict(models.regressor(model, past).fit(past), known.where(is_test)).agg(
        error("predicted_index").alias("test_mae"), error("previous_index").alias("naive_mae")
    )
    fitted = models.regressor(model, measured).fit(measured)
    forecasts = _predict(fitted, table.where("demand_index IS NULL")).select(
        "skill", "year", "week", F.col("previous_index").alias("last_index"), "predicted_index"
    )
    return forecasts, trial, fitted
