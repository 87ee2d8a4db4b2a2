"""Daily ridership forecast per transport mode.

The model is a weekday profile: the forecast for a future day is the weighted mean of the mode's
values on the same weekday over the whole history, a day counting half as much as one
``half_life`` weeks later.  A weekday without values takes the mode's weighted mean.  Training and
scoring are aggregations and joins over the per-mode daily series; nothing is collected.
``backtest`` holds out the last ``horizon`` days of every mode and scores the model against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.warehouse import by_mode
from farebox.sources.tables import broadcast_small_by_key

HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 4


def daily_series(modes: DataFrame) -> DataFrame:
    """(transport_mode, ride_date, ridership) with one non-NULL value per mode and day."""
    return (modes.groupBy("transport_mode", "ride_date").agg(F.sum("ridership").alias("ridership"))
            .where(F.col("ridership").isNotNull()))


def fit_weekday_profile(series: DataFrame, half_life: float = HALF_LIFE_WEEKS) -> DataFrame:
    """Per mode: last training day and weighted mean; and the weighted mean of each weekday."""
    last = broadcast_small_by_key(  # one row per transport mode
        series.groupBy("transport_mode").agg(F.max("ride_date").alias("trained_through")))
    age = F.datediff("trained_through", "ride_date")
    days = series.join(last, "transport_mode").withColumn("_weight", F.pow(F.lit(0.5), age / (7 * half_life)))
    mean = F.sum(F.col("_weight") * F.col("ridership")) / F.sum("_weight")
    overall = days.groupBy("transport_mode", "trained_through").agg(
        mean.alias("overall_mean"), F.count(F.lit(1)).alias("training_days"))
    weekday = days.groupBy("transport_mode", F.dayofweek("ride_date").alias("dow")).agg(mean.alias("weekday_mean"))
    return overall, weekday


def predict(overall: DataFrame, weekday: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    days = overall.select("transport_mode", "trained_through", "overall_mean", "training_days",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_day"))
    days = days.withColumn("forecast_date", F.date_add("trained_through", F.col("horizon_day")))
    days = days.withColumn("dow", F.dayofweek("forecast_date"))
    out = days.join(broadcast_small_by_key(weekday), ["transport_mode", "dow"], "left")  # modes x 7 days
    return out.select("transport_mode", "forecast_date", F.col("horizon_day").cast("long"),
                      F.coalesce("weekday_mean", "overall_mean").alias("forecast_ridership"),
                      "trained_through", F.col("training_days").cast("long"))


def forecast(modes: DataFrame, horizon: int = HORIZON_DAYS, half_life: float = HALF_LIFE_WEEKS) -> DataFrame:
    overall, weekday = fit_weekday_profile(daily_series(modes), half_life)
    return predict(overall, weekday, horizon)


def backtest(modes: DataFrame, horizon: int = HORIZON_DAYS, half_life: float = HALF_LIFE_WEEKS) -> DataFrame:
    """Per mode: mean absolute error on held-out days, of the model, the flat mean and the last known same weekday."""
    series = daily_series(modes)
    cut = series.groupBy("transport_mode").agg(F.max("ride_date").alias("_last"))
    marked = series.join(cut, "transport_mode")
    train = marked.where(F.col("ride_date") <= F.date_sub("_last", horizon)).drop("_last")
    held = marked.where(F.col("ride_date") > F.date_sub("_last", horizon)).drop("_last")
    overall, weekday = fit_weekday_profile(train, half_life)
    pred = predict(overall, weekday, horizon)
    scored = held.join(pred, (held["transport_mode"] == pred["transport_mode"])
                       & (held["ride_date"] == pred["forecast_date"])).select(
        held["transport_mode"], "ridership", "forecast_ridership",
        F.date_sub("forecast_date", (F.ceil(F.col("horizon_day") / 7) * 7).cast("int")).alias("ride_date"))
    week_before = train.select("transport_mode", "ride_date", F.col("ridership").alias("_same_weekday"))
    scored = scored.join(week_before, ["transport_mode", "ride_date"], "left")
    scored = scored.join(overall.select("transport_mode", "overall_mean"), "transport_mode")
    return scored.groupBy("transport_mode").agg(
        F.count(F.lit(1)).alias("held_out_days"),
        F.avg(F.abs(F.col("ridership") - F.col("forecast_ridership"))).alias("model_mae"),
        F.avg(F.abs(F.col("ridership") - F.col("overall_mean"))).alias("flat_mae"),
        F.avg(F.abs(F.col("ridership") - F.col("_same_weekday"))).alias("last_week_mae"))


def run_forecast_daily_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 28 days per mode from the newest-run daily estimates."""
    return forecast(by_mode(spark, tables_dir, latest=True))
