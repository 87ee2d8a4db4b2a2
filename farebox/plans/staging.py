"""Staging models: type the raw all-text feeds.

Each model is a narrow projection (plus a NULL filter), so it pipelines into whatever reads it;
nothing is deduplicated here.  Counts of the hourly feeds are rounded half away from zero per row,
daily and bridge counts must be plain integers, and stamps are zone-less wall-clock times whose
date, hour and weekday do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.functions.columns import (
    decimal_value, plain_integer, rounded_count, stamp_date, wallclock,
)
from farebox.sources.tables import write_folders


def _hourly_time_columns(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("transit_timestamp").isNotNull())
            .withColumn("transit_ts", wallclock("transit_timestamp"))
            .withColumn("transit_date", F.to_date("transit_ts"))
            .withColumn("transit_hour", F.hour("transit_ts").cast("long"))
            .withColumn("day_of_week", F.dayofweek("transit_ts").cast("long")))


def stg_subway_hourly(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed subway rows; ``keep`` names extra raw columns to carry along (such as run_date)."""
    return _hourly_time_columns(raw).select(
        "transit_ts", "transit_date", "transit_hour", "day_of_week",
        "station_complex_id",
        F.col("station_complex").alias("station_complex_name"),
        "borough", "fare_class_category", "payment_method",
        rounded_count("ridership").alias("ridership"),
        rounded_count("transfers").alias("transfers"),
        decimal_value("latitude").alias("latitude"),
        decimal_value("longitude").alias("longitude"),
        *keep,
    )


def stg_bus_hourly(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return _hourly_time_columns(raw).select(
        "transit_ts", "transit_date", "transit_hour", "day_of_week",
        "bus_route", "fare_class_category", "payment_method",
        rounded_count("ridership").alias("ridership"),
        rounded_count("transfers").alias("transfers"),
        *keep,
    )


def stg_daily_ridership(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("date").isNotNull()).select(
        stamp_date("date").alias("ride_date"),
        plain_integer("subways_total_estimated_ridership").alias("subway_ridership"),
        decimal_value("subways_of_comparable_pre_pandemic_day").alias("subway_pct_pre_pandemic"),
        plain_integer("buses_total_estimated_ridersip").alias("bus_ridership"),
        decimal_value("buses_of_comparable_pre_pandemic_day").alias("bus_pct_pre_pandemic"),
        plain_integer("lirr_total_estimated_ridership").alias("lirr_ridership"),
        decimal_value("lirr_of_comparable_pre_pandemic_day").alias("lirr_pct_pre_pandemic"),
        plain_integer("metro_north_total_estimated_ridership").alias("metro_north_ridership"),
        decimal_value("metro_north_of_comparable_pre_pandemic_day").alias("metro_north_pct_pre_pandemic"),
        plain_integer("access_a_ride_total_scheduled_trips").alias("access_a_ride_ridership"),
        plain_integer("bridges_and_tunnels_total_traffic").alias("bridges_tunnels_traffic"),
        plain_integer("staten_island_railway_total_estimated_ridership").alias("sir_ridership"),
    )


def stg_bridges_tunnels(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("collection_date").isNotNull()).select(
        "plaza",
        stamp_date("collection_date").alias("collection_date"),
        plain_integer("day_of_week").alias("day_of_week"),
        plain_integer("holiday").alias("is_holiday"),
        plain_integer("total").alias("total_traffic"),
        plain_integer("class_1").alias("passenger_vehicles"),
        plain_integer("class_2").alias("class_2_vehicles"),
        plain_integer("class_3").alias("class_3_vehicles"),
    )


def stg_stations(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("complex_id").alias("station_complex_id"),
        F.col("display_name").alias("station_complex_name"),
        "borough", "daytime_routes",
        decimal_value("latitude").alias("latitude"),
        decimal_value("longitude").alias("longitude"),
        F.col("ada").eqNullSafe("1").alias("is_ada_accessible"),
    )


# Shapes a raw hourly row must have to be staged: the stamp form and a signed decimal count.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
COUNT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def subway_row_problem(raw: DataFrame):
    """The first reason a raw subway row cannot be staged, or NULL for a good row."""
    ts, sid = F.col("transit_timestamp"), F.col("station_complex_id")
    r, t = F.col("ridership"), F.col("transfers")
    parsed = F.try_to_timestamp(ts, F.lit(STAMP_FORMAT))
    bad_count = ((r.isNotNull() & ~r.rlike(COUNT_PATTERN)) | (t.isNotNull() & ~t.rlike(COUNT_PATTERN)))
    negative = (r.try_cast("double") < 0) | (t.try_cast("double") < 0)
    return (F.when(ts.isNull(), "missing_timestamp")
            .when(~ts.rlike(STAMP_PATTERN) | parsed.isNull(), "bad_timestamp")
            .when(sid.isNull(), "missing_station")
            .when(bad_count, "bad_count")
            .when(F.coalesce(negative, F.lit(False)), "negative_count"))


def split_bad_rows(raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write good rows to ``root/clean`` and bad rows with their reason to ``root/quarantine``.

    One scan and one write: rows are tagged once and written partitioned by their verdict, so the
    two tables together hold every input row exactly once.
    """
    tagged = raw.withColumn("reason", subway_row_problem(raw))
    verdict = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    write_folders(tagged.withColumn("verdict", verdict), root, ["verdict"], mode="overwrite")
    spark = raw.sparkSession
    written = spark.read.schema(StructType([*tagged.schema.fields, StructField("verdict", StringType())])).parquet(root)
    return (written.where("verdict = 'clean'").drop("reason", "verdict"),
            written.where("verdict = 'quarantine'").drop("verdict"))
