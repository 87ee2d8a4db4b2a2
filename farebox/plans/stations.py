"""Station reports over both years of hourly data: recovery, closures, clean names, day types, and the dashboard cube."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farebox.functions.columns import safe_ratio, time_period
from farebox.plans import staging
from farebox.plans.warehouse import latest_raw, output_path, raw, typed_subway
from farebox.sources.loading import load_latest
from farebox.sources.tables import cut_lineage, write_table

#: Shortest span of days without riders that counts as a closure.
CLOSURE_DAYS = 7
DAY_TYPES = 5


def both_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed newest-run rows of both yearly subway tables that name a station."""
    rows = raw(spark, tables_dir, "raw_subway_hourly").unionByName(raw(spark, tables_dir, "raw_subway_hourly_2023"))
    return staging.stg_subway_hourly(load_latest(rows, "raw_subway_hourly")).where("station_complex_id is not null")


def station_recovery_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's monthly ridership against the same month a year earlier."""
    monthly = (both_years(spark, tables_dir)
               .groupBy(F.trunc("transit_date", "month").alias("month_start"), "station_complex_id")
               .agg(F.sum("ridership").alias("monthly_ridership")))
    month_number = F.year("month_start") * 12 + F.month("month_start")
    year_earlier = Window.partitionBy("station_complex_id").orderBy(month_number).rangeBetween(-12, -12)
    return (monthly.withColumn("prior_year_ridership", F.max("monthly_ridership").over(year_earlier))
            .withColumn("recovery_ratio", safe_ratio("monthly_ridership", "prior_year_ridership")))


def closures(rides: DataFrame, shortest: int = CLOSURE_DAYS) -> DataFrame:
    """Spans of at least ``shortest`` days without a rider, after a station's first day with one.

    ``rides`` holds station_complex_id, transit_date and ridership; the last span of a station may
    reach the newest date of any station and is then not ``reopened``.
    """
    last_day = rides.agg(F.max("transit_date")).first()[0]
    open_days = (rides.groupBy("station_complex_id", "transit_date").agg(F.sum("ridership").alias("_riders"))
                 .where("_riders > 0"))
    following = F.lead("transit_date").over(Window.partitionBy("station_complex_id").orderBy("transit_date"))
    spans = open_days.select("station_complex_id", F.date_add("transit_date", 1).alias("closed_from"),
                             following.alias("_next"))
    closed_to = F.coalesce(F.date_sub("_next", 1), F.lit(last_day).cast("date"))
    return (spans.withColumn("closed_to", closed_to)
            .withColumn("days", (F.datediff("closed_to", "closed_from") + 1).cast("long"))
            .where(F.col("days") >= shortest)
            .select("station_complex_id", "closed_from", "closed_to", "days",
                    F.col("_next").isNotNull().alias("reopened")))


def station_closure_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When subway stations were closed for a week or more, over both years."""
    return closures(both_years(spark, tables_dir))


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Unicode composed form (NFC), which Spark has no function for."""
    return names.str.normalize("NFC")


def clean_name(name: str) -> F.Column:
    """Composed form, no white space around hyphens or at the ends, single spaces elsewhere; NULL when nothing is left."""
    joined = F.regexp_replace(composed(name), r"[ \t\r\n]*-[ \t\r\n]*", "-")
    return F.nullif(F.trim(F.regexp_replace(joined, r"[ \t\r\n]+", " ")), F.lit(""))


def conform_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean name per station id: the newest snapshot's most frequent one, else the feeds'.

    Rows are counted per spelling first, so only distinct spellings are cleaned.
    """
    feeds = [raw(spark, tables_dir, t).select("station_complex_id", F.col("station_complex").alias("_name"),
                                              F.lit(0).alias("_listed"))
             for t in ("raw_subway_hourly", "raw_subway_hourly_2023")]
    listed = latest_raw(spark, tables_dir, "raw_stations").select(
        F.col("complex_id").alias("station_complex_id"), F.col("display_name").alias("_name"), F.lit(1).alias("_listed"))
    spellings = (feeds[0].unionByName(feeds[1]).unionByName(listed).where("station_complex_id is not null")
                 .groupBy("station_complex_id", "_name")
                 .agg(F.sum("_listed").alias("_listed"), F.count(F.lit(1)).alias("_rows")))
    forms = (spellings.withColumn("_form", clean_name("_name")).groupBy("station_complex_id", "_form")
             .agg(F.sum("_listed").alias("_listed"), F.sum("_rows").alias("_rows"), F.count("_form").alias("_spellings")))
    in_snapshot = F.col("_listed") > 0
    rank = F.struct(F.when(in_snapshot, "1 snapshot").otherwise("2 feed").alias("source"),
                    (-F.when(in_snapshot, F.col("_listed")).otherwise(F.col("_rows"))).alias("order"),
                    F.col("_form").alias("name"))
    best = (forms.groupBy("station_complex_id")
            .agg(F.min(F.when(F.col("_form").isNotNull(), rank)).alias("_best"), F.sum("_spellings").alias("spellings")))
    return best.select("station_complex_id", F.col("_best.name").alias("station_name"),
                       F.substring("_best.source", 3, 8).alias("source"), "spellings")


def dashboard_ridership_cube(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly ridership and active stations by borough, period of day and payment method, with every subtotal.

    Rows are summed per station first, so the subtotals expand that small table and not the feed.
    """
    axes = {"borough": "all_boroughs", "time_period": "all_periods", "payment_method": "all_methods"}
    rides = typed_subway(spark, tables_dir, latest=True).select(
        F.trunc("transit_date", "month").alias("month_start"), "borough", time_period("transit_hour").alias("time_period"),
        F.lower(F.trim("payment_method")).alias("payment_method"), "station_complex_id", "ridership")
    per_station = (rides.groupBy("month_start", *axes, "station_complex_id")
                   .agg(F.sum("ridership").alias("_rides"), F.max(F.col("ridership") > 0).alias("_active")))
    sets = [["month_start", *kept] for n in range(len(axes) + 1) for kept in combinations(axes, n)]
    cube = per_station.groupingSets(sets, "month_start", *axes).agg(
        *[(F.grouping(axis) == 1).alias(flag) for axis, flag in axes.items()],
        F.sum("_rides").alias("ridership"),
        F.count_distinct(F.when(F.col("_active"), F.col("station_complex_id"))).alias("stations"))
    return write_table(cube, output_path(spark, out_dir, "dashboard_ridership_cube"))


def station_day_types(spark: SparkSession, tables_dir: str, types: int = DAY_TYPES) -> DataFrame:
    """Stations grouped by the shape of their day: k-means over each hour's share of the station's riders.

    Stations are put in order before the fit, so a rerun starts from the same centres.
    """
    hours = list(range(24))
    rides = typed_subway(spark, tables_dir, latest=True).where("station_complex_id is not null")
    in_hour = [F.coalesce(F.sum(F.when(F.col("transit_hour") == h, F.col("ridership"))), F.lit(0)).alias(f"_h{h}")
               for h in hours]
    totals = (rides.groupBy("station_complex_id").agg(F.sum("ridership").alias("total_ridership"), *in_hour)
              .where("total_ridership > 0"))
    shares = totals.select("station_complex_id", "total_ridership",
                           *[(F.col(f"_h{h}") / F.col("total_ridership")).alias(f"_h{h}") for h in hours])
    profiles = cut_lineage(VectorAssembler(inputCols=[f"_h{h}" for h in hours], outputCol="_profile")
                           .transform(shares).select("station_complex_id", "total_ridership", "_profile")
                           .orderBy("station_complex_id"))
    if profiles.isEmpty():
        return profiles.select("station_complex_id", "total_ridership", F.lit(1).cast("long").alias("station_type"))
    model = KMeans(k=types, seed=1, maxIter=200, tol=0.0, featuresCol="_profile", predictionCol="_type").fit(profiles)
    return model.transform(profiles).select("station_complex_id", "total_ridership",
                                            (F.col("_type") + 1).cast("long").alias("station_type"))
