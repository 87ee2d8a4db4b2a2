"""Analytic reports over the typed feeds.

All reports aggregate first (partial aggregation absorbs hot stations and routes), and window only
over aggregated rows whose partitions are bounded by the number of stations, modes or hours.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import safe_ratio, time_period, week_start
from farebox.operators import transforms as T
from farebox.plans import marts
from farebox.plans.warehouse import by_mode, raw, typed_bridges, typed_bus, typed_subway
from farebox.schemas import RAW_SCHEMAS
from farebox.sources.loading import latest_snapshot, with_event_month
from farebox.sources.tables import broadcast_small_by_key

# English weekday names, Sunday first, matching day_of_week 1..7.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

#: Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch (rank error about 1 / accuracy of the group size).
QUANTILE_ACCURACY = 10_000


def _month(c="transit_date"):
    return F.trunc(F.col(c), "month")


def borough_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub = typed_subway(spark, tables_dir)
    day_type = F.when(F.col("day_of_week").isin(1, 7), "weekend").otherwise("weekday")
    return (sub.groupBy("borough", "transit_hour", day_type.alias("day_type"))
            .agg(F.sum("ridership").alias("total_ridership"),
                 F.count_distinct("transit_date").alias("days"))
            .withColumn("avg_ridership", safe_ratio("total_ridership", "days")))


def station_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub = typed_subway(spark, tables_dir).where(F.col("station_complex_id").isNotNull())
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return (sub.groupBy("station_complex_id", "day_of_week")
            .agg(F.count_distinct("transit_date").alias("days"),
                 F.sum("ridership").alias("total_ridership"))
            .select("station_complex_id", "day_of_week",
                    F.element_at(names, F.col("day_of_week").cast("int")).alias("day_name"),
                    "days", "total_ridership",
                    safe_ratio("total_ridership", "days").alias("avg_daily_ridership")))


def bus_route_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (typed_bus(spark, tables_dir).groupBy("transit_date", "bus_route")
            .agg(F.sum("ridership").alias("daily_ridership"),
                 F.sum("transfers").alias("daily_transfers")))


def bus_route_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (typed_bus(spark, tables_dir).groupBy("transit_date", "bus_route", "transit_hour")
            .agg(F.sum("ridership").alias("total_ridership"))
            .withColumn("time_period", time_period("transit_hour")))


def busiest_hour_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak hour per station-day from the hour totals, ties to the earliest hour, without a window.

    Each hour total and its hour are packed into one long, ``total * 32 + (23 - hour)``, whose
    maximum is the greatest total with the earliest hour; a fixed-width maximum keeps the
    aggregation a partial hash aggregation (a maximum over a struct would sort).
    """
    sub = (typed_subway(spark, tables_dir)
           .where(F.col("station_complex_id").isNotNull() & F.col("ridership").isNotNull()))
    hours = (sub.groupBy("transit_date", "station_complex_id", "transit_hour")
             .agg(F.sum("ridership").alias("hour_total")))
    packed = F.col("hour_total") * 32 + (23 - F.col("transit_hour"))
    best = (hours.groupBy("transit_date", "station_complex_id")
            .agg(F.max(packed).alias("_best"), F.sum("hour_total").alias("day_ridership")))
    peak_total = F.floor(F.col("_best") / 32).cast("long")
    return best.select("transit_date", "station_complex_id",
                       (23 - F.pmod(F.col("_best"), F.lit(32))).cast("long").alias("peak_hour"),
                       peak_total.alias("peak_ridership"), "day_ridership",
                       safe_ratio(peak_total, "day_ridership").alias("peak_share"))


def top_stations_by_month(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` busiest stations per month (competition rank, ties kept)."""
    sub = typed_subway(spark, tables_dir).where(F.col("station_complex_id").isNotNull())
    monthly = (sub.groupBy(_month().alias("month_start"), "station_complex_id")
               .agg(F.sum("ridership").alias("monthly_ridership"))
               .where(F.col("monthly_ridership").isNotNull()))
    w = Window.partitionBy("month_start").orderBy(F.col("monthly_ridership").desc())
    return (monthly.withColumn("rank", F.rank().over(w).cast("long"))
            .where(F.col("rank") <= top))


def station_share_of_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub = (typed_subway(spark, tables_dir)
           .where(F.col("borough").isNotNull() & F.col("station_complex_id").isNotNull()))
    per_station = (sub.groupBy(_month().alias("month_start"), "borough", "station_complex_id")
                   .agg(F.coalesce(F.sum("ridership"), F.lit(0)).alias("station_ridership")))
    w = Window.partitionBy("month_start", "borough")
    return (per_station.withColumn("borough_ridership", F.sum("station_ridership").over(w))
            .withColumn("share", safe_ratio("station_ridership", "borough_ridership")))


def payment_mix_by_borough_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub = typed_subway(spark, tables_dir)
    method = F.lower(F.trim(F.col("payment_method")))
    r = F.col("ridership")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, r)), F.lit(0))

    is_omny = F.coalesce(method == "omny", F.lit(False))
    is_card = F.coalesce(method == "metrocard", F.lit(False))
    out = (sub.groupBy(_month().alias("month_start"), "borough")
           .agg(total(is_omny).alias("omny_ridership"),
                total(is_card).alias("metrocard_ridership"),
                total(~is_omny & ~is_card).alias("other_ridership")))
    all_rides = F.col("omny_ridership") + F.col("metrocard_ridership") + F.col("other_ridership")
    return out.withColumn("omny_share", safe_ratio("omny_ridership", all_rides))


def pivot_payment_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub = typed_subway(spark, tables_dir)
    return T.pivot(sub, ["transit_date", "station_complex_id"], "payment_method",
                   ["metrocard", "omny"], value_column="ridership", else_value=0)


def ridership_histogram(spark: SparkSession, tables_dir: str, min_value: float = 0,
                        max_value: float = 200, num_buckets: int = 20) -> DataFrame:
    sub = typed_subway(spark, tables_dir)
    return (sub.groupBy(T.width_bucket("ridership", min_value, max_value, num_buckets).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))


def safe_metrics_station_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = marts.int_station_daily_totals(typed_subway(spark, tables_dir))
    return daily.select(
        "transit_date", "station_complex_id", "station_complex_name", "daily_ridership",
        "daily_transfers",
        T.safe_add("daily_ridership", "daily_transfers").cast("long").alias("total_movements"),
        T.safe_subtract("daily_ridership", "daily_transfers").cast("long").alias("net_riders"),
        T.safe_divide("daily_transfers", "daily_ridership").alias("transfer_share"))


def station_hour_grid_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station x date x hour of the data's date range, zero-filled.

    The feed is read once: it is aggregated to station-date-hour (NULL stations kept only to
    fix the date range) and materialised in the checkpoint folder; the range, the station list and
    the recorded totals all come from that aggregate.  Each station's days are joined with one row per
    recorded day that holds its hours, and only then expanded to hours, which shuffles nothing more.
    """
    from farebox.sources.tables import cut_lineage
    hours_seen = cut_lineage(
        typed_subway(spark, tables_dir).groupBy("station_complex_id", "transit_date", "transit_hour")
        .agg(F.sum("ridership").alias("_sum")))
    bounds = hours_seen.agg(F.min("transit_date").alias("lo"), F.max("transit_date").alias("hi")).first()
    recorded = hours_seen.where(F.col("station_complex_id").isNotNull())
    if bounds is None or bounds["lo"] is None:
        return recorded.select("station_complex_id", "transit_date", "transit_hour",
                               F.lit(0).cast("long").alias("ridership"),
                               F.lit(True).alias("has_data")).limit(0)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stations = (recorded.select("station_complex_id").distinct()
                .repartition(parts, "station_complex_id"))
    days = F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
    hours = F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))
    by_day = recorded.groupBy("station_complex_id", "transit_date").agg(F.map_from_entries(F.collect_list(
        F.struct("transit_hour", F.coalesce("_sum", F.lit(0)).alias("ridership")))).alias("_recorded"))
    grid = (stations.withColumn("transit_date", F.explode(days))
            .join(by_day, ["station_complex_id", "transit_date"], "left")
            .withColumn("transit_hour", F.explode(hours))
            .withColumn("_ridership", F.try_element_at("_recorded", F.col("transit_hour"))))
    return grid.select("station_complex_id", "transit_date", "transit_hour",
                       F.coalesce("_ridership", F.lit(0)).cast("long").alias("ridership"),
                       F.col("_ridership").isNotNull().alias("has_data"))


def rolling_7day_mode_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    modes = by_mode(spark, tables_dir, latest=True)
    day = (modes.groupBy("transport_mode", "ride_date").agg(F.sum("ridership").alias("ridership"))
           .withColumn("_day", F.unix_date("ride_date")))
    w = Window.partitionBy("transport_mode").orderBy("_day").rangeBetween(-6, 0)
    return (day.withColumn("rolling_7d_ridership", F.sum("ridership").over(w))
            .withColumn("days_in_window", F.count("ridership").over(w))
            .withColumn("rolling_7d_avg", safe_ratio("rolling_7d_ridership", "days_in_window"))
            .select("ride_date", "transport_mode", "ridership", "rolling_7d_ridership",
                    "days_in_window", "rolling_7d_avg"))


def mode_yoy_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = marts.fct_monthly_trends(by_mode(spark, tables_dir, latest=True)).select(
        "month_start", "transport_mode", "monthly_ridership")
    prior = monthly.select(F.add_months("month_start", 12).alias("month_start"), "transport_mode",
                           F.col("monthly_ridership").alias("prior_year_ridership"))
    return (monthly.join(prior, ["month_start", "transport_mode"], "left")
            .withColumn("yoy_ratio", safe_ratio("monthly_ridership", "prior_year_ridership")))


def daily_vs_hourly_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farebox.plans.warehouse import typed_daily
    daily = (typed_daily(spark, tables_dir, latest=True).groupBy("ride_date")
             .agg(F.sum("subway_ridership").alias("daily_total")))
    hourly = (typed_subway(spark, tables_dir, latest=True, keep=("transit_mode",))
              .where(F.col("transit_mode") == "subway")
              .groupBy(F.col("transit_date").alias("ride_date"))
              .agg(F.sum("ridership").alias("hourly_total")))
    return (daily.join(hourly, "ride_date", "full")
            .withColumn("ratio", safe_ratio("hourly_total", "daily_total"))
            .select("ride_date", "daily_total", "hourly_total", "ratio"))


def bridges_weekly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = typed_bridges(spark, tables_dir, latest=True)
    return (b.groupBy("plaza", week_start("collection_date").alias("week_start"))
            .agg(F.sum("total_traffic").alias("total_traffic"),
                 F.sum("passenger_vehicles").alias("passenger_vehicles"),
                 F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("total_traffic").isNull()).alias("missing_totals")))


def bridges_holiday_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = typed_bridges(spark, tables_dir, latest=True)
    t = F.col("total_traffic")
    holiday = F.col("is_holiday") == 1
    weekday = (F.col("is_holiday") == 0) & F.col("day_of_week").between(2, 6)
    out = b.groupBy("plaza").agg(
        F.count(F.when(holiday, t)).alias("holiday_days"),
        F.avg(F.when(holiday, t)).alias("holiday_avg"),
        F.count(F.when(weekday, t)).alias("weekday_days"),
        F.avg(F.when(weekday, t)).alias("weekday_avg"))
    return out.withColumn("holiday_ratio", safe_ratio("holiday_avg", "weekday_avg"))


def approx_station_hourly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub = (typed_subway(spark, tables_dir)
           .where(F.col("station_complex_id").isNotNull() & F.col("ridership").isNotNull()))
    q = F.percentile_approx("ridership", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (sub.groupBy("station_complex_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("station_complex_id", "n",
                    F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99")))


def approx_active_station_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub = typed_subway(spark, tables_dir).where(F.col("ridership") > 0)
    pair = F.struct("station_complex_id", "transit_ts")
    return (sub.groupBy(_month().alias("month_start"), "borough")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(pair, DISTINCT_RSD).alias("active_station_hours")))


def fare_class_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.column_values(raw(spark, tables_dir, "raw_subway_hourly"), "fare_class_category")


def normalize_station_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.normalize_columns(raw(spark, tables_dir, "raw_stations"), exclude=["ADA_NOTES", "Chunk"],
                               prefix="stn_")


def surrogate_keys_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir, "raw_subway_hourly")
    key = T.surrogate_key(["transit_timestamp", "station_complex_id", "fare_class_category",
                           "payment_method"], nulls_as_empty=True)
    return r.select("transit_timestamp", "station_complex_id", "fare_class_category",
                    "payment_method", "run_date", "chunk", key.alias("hourly_key"))


def request_url_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farebox.sources.tables import read_table
    pages = read_table(spark, tables_dir, "api_pages")
    u = F.col("request_url")
    return (pages.groupBy(T.url_host(u).alias("host"), T.url_path(u).alias("path"),
                          T.url_parameter(u, "$limit").alias("limit_param"),
                          T.url_parameter(u, "$offset").alias("offset_param"))
            .agg(F.count(F.lit(1)).alias("requests")))


def unpivot_bridge_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.unpivot(typed_bridges(spark, tables_dir), cast_to="string",
                     exclude=["plaza", "collection_date"], remove=["day_of_week", "is_holiday"])


def union_hourly_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["raw_subway_hourly", "raw_bus_hourly"]
    return T.union_relations([raw(spark, tables_dir, n) for n in names], names=names)


def register_raw_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Expose the raw feeds of a tables folder as temporary views named after them."""
    from farebox.plans.warehouse import RAW_TABLES
    for name in RAW_TABLES:
        raw(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(RAW_TABLES)


def union_raw_by_pattern(spark: SparkSession, tables_dir: str, pattern: str = "raw_%_hourly") -> DataFrame:
    register_raw_tables(spark, tables_dir)
    return T.union_by_pattern(spark, pattern)


def dedupe_stations_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = raw(spark, tables_dir, "raw_stations")
    others = [c for c in st.columns if c not in ("complex_id", "run_date")]
    order = [F.col("run_date").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in others]
    return T.deduplicate(st, ["complex_id"], order)


def extract_month_windows(spark: SparkSession, tables_dir: str, start_date="2024-06-15",
                          as_of="2025-01-06") -> DataFrame:
    """Daily rows in the whole-month windows from ``start_date`` (floored to its month) to ``as_of``.

    The text range filter is a superset that Parquet can push down and use to skip row groups;
    the exact date filter follows it.
    """
    start = dt.date.fromisoformat(str(start_date)[:10]).replace(day=1)
    end = dt.date.fromisoformat(str(as_of)[:10])
    daily = raw(spark, tables_dir, "raw_daily_ridership")
    d = F.to_date(F.col("date").try_cast("timestamp_ntz"))
    out = (daily.where((F.col("date") >= start.isoformat()) & (F.col("date") < end.isoformat()))
           .where((d >= F.lit(start)) & (d < F.lit(end))))
    return with_event_month(out, "raw_daily_ridership")


def newest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot(raw(spark, tables_dir, "raw_stations"))


def bus_route_share_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bus route's share of the day's bus ridership (routes compared exactly, every run)."""
    per_route = (typed_bus(spark, tables_dir).groupBy("transit_date", "bus_route")
                 .agg(F.coalesce(F.sum("ridership"), F.lit(0)).alias("route_ridership")))
    w = Window.partitionBy("transit_date")
    return (per_route.withColumn("day_ridership", F.sum("route_ridership").over(w))
            .withColumn("share", safe_ratio("route_ridership", "day_ridership")))


def station_accessibility_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly subway ridership per borough at stations fully accessible in the newest snapshot.

    A complex counts as accessible when any of its rows in the newest snapshot has ``ada = '1'``;
    the snapshot is reduced to one row per complex before the join, so a
    complex listed twice never doubles ridership.
    """
    stations = (newest_stations(spark, tables_dir).groupBy(F.col("complex_id").alias("station_complex_id"))
                .agg(F.max(F.col("ada").eqNullSafe("1")).alias("accessible")))
    per_station = (typed_subway(spark, tables_dir)
                   .groupBy(_month().alias("month_start"), "borough", "station_complex_id")
                   .agg(F.coalesce(F.sum("ridership"), F.lit(0)).alias("ridership")))
    joined = per_station.join(stations, "station_complex_id", "left")
    acc = F.coalesce(F.col("accessible"), F.lit(False))
    out = joined.groupBy("month_start", "borough").agg(
        F.sum("ridership").alias("total_ridership"),
        F.sum(F.when(acc, F.col("ridership")).otherwise(0)).alias("accessible_ridership"),
        F.count_if(acc).alias("accessible_stations"),
        F.count(F.lit(1)).alias("stations"))
    return out.withColumn("accessible_share", safe_ratio("accessible_ridership", "total_ridership"))


def bridge_plaza_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Plaza-days whose total is more than ``threshold`` standard deviations from the plaza's
    mean for that weekday (newest-run data, weekday as sent, null totals left out)."""
    b = typed_bridges(spark, tables_dir, latest=True).where(F.col("total_traffic").isNotNull())
    stats = (b.groupBy("plaza", "day_of_week")
             .agg(F.avg("total_traffic").alias("weekday_mean"),
                  F.stddev_samp("total_traffic").alias("weekday_stddev")))
    z = F.try_divide(F.col("total_traffic") - F.col("weekday_mean"), F.col("weekday_stddev"))
    return (b.join(stats, ["plaza", "day_of_week"])
            .select("plaza", "collection_date", "day_of_week", "total_traffic", "weekday_mean",
                    "weekday_stddev", z.alias("z_score"))
            .where(F.abs(F.col("z_score")) > threshold))


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, event month and run: rows landed, and the share that the month's first run did not have yet.

    Records are compared by all their fields; of a record landed several times, the surplus over the first
    run's is late.  Rows with no stamp are left out.  A month that only one run landed has nothing late, so
    only the others' records are compared, each sent once, as a hash, to the task that counts its copies.
    """
    parts = []
    slot = ["event_month", "run_date"]
    for table in ("raw_subway_hourly", "raw_bus_hourly", "raw_daily_ridership", "raw_bridges_tunnels"):
        fields = [f for f in RAW_SCHEMAS[table].fieldNames() if f not in ("run_date", "chunk", "landed_at")]
        rows = with_event_month(raw(spark, tables_dir, table), table).where(F.col("event_month").isNotNull())
        landed = rows.groupBy(*slot).agg(F.count(F.lit(1)).alias("rows"))
        again = (landed.groupBy("event_month").agg(F.min("run_date").alias("_first"), F.count("run_date").alias("_runs"))
                 .where("_runs > 1"))
        counted = (rows.join(broadcast_small_by_key(again), "event_month")  # one row per month
                   .select(*slot, (F.col("run_date") == F.col("_first")).alias("_is_first"),
                           F.unhex(F.md5(F.to_json(F.struct(*fields)))).alias("_record"))
                   .repartition("_record").groupBy("_record", *slot, "_is_first").agg(F.count(F.lit(1)).alias("_n")))
        known = F.coalesce(F.max(F.when(F.col("_is_first"), F.col("_n"))).over(Window.partitionBy("_record")), F.lit(0))
        late = (counted.withColumn("_late", F.greatest(F.col("_n") - known, F.lit(0))).where(~F.col("_is_first"))
                .groupBy(*slot).agg(F.sum("_late").alias("_late")))
        parts.append(landed.join(broadcast_small_by_key(late), slot, "left")  # one row per month and run
                     .select(F.lit(table).alias("table_name"), *slot, "rows", F.coalesce("_late", F.lit(0)).alias("late_rows")))
    return reduce(DataFrame.unionByName, parts).withColumn("late_share", safe_ratio("late_rows", "rows"))


def route_hour_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus boardings per route, month and hour of day against the route's busiest hour that month.

    load_factor = hour ridership / the greatest hour ridership of the route in the month; routes
    compare exactly, null routes left out, every landed row counted.
    """
    bus = typed_bus(spark, tables_dir).where(F.col("bus_route").isNotNull())
    per_hour = (bus.groupBy(_month().alias("month_start"), "bus_route", "transit_hour")
                .agg(F.coalesce(F.sum("ridership"), F.lit(0)).alias("hour_ridership")))
    w = Window.partitionBy("month_start", "bus_route")
    return (per_hour.withColumn("peak_hour_ridership", F.max("hour_ridership").over(w))
            .withColumn("load_factor", safe_ratio("hour_ridership", "peak_hour_ridership")))
