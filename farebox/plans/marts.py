"""Intermediate models, dimensions and facts of the ridership star schema.

Aggregations group on their full keys with partial (map-side) aggregation, so a station holding a
large share of the rows is combined inside each input partition before the shuffle.  Dimension
joins broadcast the dimension only after its size is checked; the hourly fact aggregates before it
joins, keeping the join input at one row per station-hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import time_period
from farebox.operators.transforms import date_spine

# Transport modes of the daily estimates: (mode label, ridership column, share column or None).
DAILY_MODES = (
    ("Subway", "subway_ridership", "subway_pct_pre_pandemic"),
    ("Bus", "bus_ridership", "bus_pct_pre_pandemic"),
    ("LIRR", "lirr_ridership", "lirr_pct_pre_pandemic"),
    ("Metro-North", "metro_north_ridership", "metro_north_pct_pre_pandemic"),
    ("SIR", "sir_ridership", None),
    ("Access-A-Ride", "access_a_ride_ridership", None),
    ("Bridges & Tunnels", "bridges_tunnels_traffic", None),
)

CALENDAR_START = dt.date(2020, 1, 1)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def int_ridership_daily_by_mode(daily: DataFrame) -> DataFrame:
    """Seven rows per typed day, one per mode, NULL measures kept (one scan with ``stack``)."""
    parts = []
    for mode, ridership, share in DAILY_MODES:
        parts += [f"'{mode}'", f"cast({ridership} as bigint)",
                  f"cast({share} as double)" if share else "cast(null as double)"]
    return daily.selectExpr(
        "ride_date",
        f"stack({len(DAILY_MODES)}, {', '.join(parts)}) as (transport_mode, ridership, pct_pre_pandemic)")


def int_station_daily_totals(subway: DataFrame) -> DataFrame:
    return (subway.groupBy("transit_date", "station_complex_id", "station_complex_name")
            .agg(F.sum("ridership").alias("daily_ridership"),
                 F.sum("transfers").alias("daily_transfers")))


def int_subway_peak_hours(subway: DataFrame) -> DataFrame:
    return (subway.groupBy("transit_date", "station_complex_id", "station_complex_name", "transit_hour")
            .agg(F.sum("ridership").alias("total_ridership"))
            .withColumn("time_period", time_period("transit_hour")))


def dim_calendar(spark: SparkSession, as_of, start=CALENDAR_START) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``as_of``."""
    spine = date_spine(spark, "day", _as_date(start), _as_date(as_of))
    d = F.col("date_day")
    return spine.select(
        d,
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dim_stations(stations: DataFrame) -> DataFrame:
    return stations.select("station_complex_id", "station_complex_name", "borough", "daytime_routes",
                           "latitude", "longitude", "is_ada_accessible")


def fct_daily_ridership(by_mode: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each by-mode row with its calendar attributes; days outside the calendar keep NULLs.

    The calendar has one row per day of a fixed range, so its size is known before the join.
    """
    cal = F.broadcast(calendar.select("date_day", "day_name", "is_weekend", "month_name",
                                      "quarter", "year"))
    return (by_mode.join(cal, by_mode["ride_date"] == cal["date_day"], "left")
            .select("ride_date", "transport_mode", "ridership", "pct_pre_pandemic", "day_name",
                    "is_weekend", "month_name", "quarter", "year"))


def fct_hourly_station_ridership(peak: DataFrame, stations: DataFrame) -> DataFrame:
    """Peak-hour rows paired with every station row of the same id; unknown ids keep NULLs."""
    dim = stations.select("station_complex_id", "borough", "latitude", "longitude")
    return (peak.join(dim, "station_complex_id", "left")
            .select("transit_date", "station_complex_id", "station_complex_name", "transit_hour",
                    "time_period", "total_ridership", "borough", "latitude", "longitude"))


def fct_monthly_trends(by_mode: DataFrame) -> DataFrame:
    return (by_mode.groupBy(F.trunc("ride_date", "month").alias("month_start"), "transport_mode")
            .agg(F.sum("ridership").alias("monthly_ridership"),
                 F.avg("pct_pre_pandemic").alias("avg_pct_pre_pandemic"),
                 F.count(F.lit(1)).alias("days_in_month")))
