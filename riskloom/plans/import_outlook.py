"""Import forecasts per commodity, with their record over the last twelve months."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.customs import monthly_imports
from riskloom.session import configure_session
from riskloom.sources.snapshots import as_table

SEASON = 12
LEVEL_GAIN, TREND_GAIN, SEASON_GAIN = 0.3, 0.1, 0.3


def forecast(history: np.ndarray) -> np.ndarray:
    """The twelve months after ``history``, which has at least twelve: level, trend and season, each smoothed."""
    level, trend = history[:SEASON].mean(), 0.0
    seasons = list(history[:SEASON] - level)
    for value in history[SEASON:]:
        season, before = seasons[-SEASON], level
        level = LEVEL_GAIN * (value - season) + (1 - LEVEL_GAIN) * (level + trend)
        trend = TREND_GAIN * (level - before) + (1 - TREND_GAIN) * trend
        seasons.append(SEASON_GAIN * (value - level) + (1 - SEASON_GAIN) * season)
    ahead = np.arange(1, SEASON + 1)
    return np.maximum(level + ahead * trend + np.array(seasons[-SEASON:]), 0)


def outlook(series: pd.DataFrame) -> pd.DataFrame:
    """A commodity's forecast, and how far off such forecasts and last year's values were for its last twelve months."""
    series = series.sort_values("month")
    quantity = series["quantity"].to_numpy(float)
    if len(quantity) < 2 * SEASON:
        return pd.DataFrame(columns=["commodity", "month", "forecast", "model_error", "last_year_error"])
    earlier, latest = quantity[:-SEASON], quantity[-SEASON:]
    after = pd.Timestamp(series["month"].iloc[-1])
    return pd.DataFrame({
        "commodity": series["commodity"].iloc[0],
        "month": [(after + pd.DateOffset(months=h)).date() for h in range(1, SEASON + 1)],
        "forecast": forecast(quantity),
        "model_error": np.abs(forecast(earlier) - latest).mean(),
        "last_year_error": np.abs(earlier[-SEASON:] - latest).mean(),
    })


def import_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each monitored commodity's imports of the next twelve months.

    Declarations are added up per commodity and month before a task sees a
    whole series.  Commodities with under 24 months have no forecast.
    """
    configure_session(spark)
    months = monthly_imports(spark, root).select("commodity", F.make_date("year", "month", F.lit(1)).alias("month"), "quantity")
    forecasts = months.groupBy("commodity").applyInPandas(
        outlook, "commodity string, month date, forecast double, model_error double, last_year_error double"
    )
    return as_table(forecasts, "import_forecast")
