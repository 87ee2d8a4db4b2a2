"""Structured Streaming jobs over landed feed files.

Landed Parquet files are read incrementally with a declared all-text schema.  Every job keeps a
checkpoint, so a stopped or failed query resumes at the first uncommitted batch:

* staging appends typed rows through the Parquet file sink, whose commit log makes each batch
  visible exactly once;
* running totals and the newest-run merge keep aggregation state in the checkpoint and upsert each
  batch's changed keys into a keyed Parquet table (a replayed batch rewrites the same values);
* the network's hours keep running sums of both feeds by run, so either feed may run ahead or land late;
* station outages keep the first and last served hour of every station and day, which is all that a gap of
  more than a day depends on, and report an outage once while it lasts;
* the borough window counts close one-hour event-time windows after a lateness allowance and
  drop rows that arrive later.

``trigger`` is passed to ``writeStream.trigger``; ``{"availableNow": True}`` drains what has landed
and stops, ``{"processingTime": "1 minute"}`` keeps polling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.columns import safe_ratio
from farebox.operators.merge import upsert_by_key
from farebox.plans import staging
from farebox.schemas import RAW_BUS_HOURLY, RAW_SUBWAY_HOURLY
from farebox.sources.tables import has_files

DEFAULT_TRIGGER = {"availableNow": True}
SUBWAY_TOTALS_KEY = ["transit_date", "station_complex_id", "transit_hour"]
BUS_KEY = ["transit_ts", "bus_route", "fare_class_category", "payment_method"]


def landed_stream(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed Parquet files under ``landing_dir``, oldest first; a limit on files per batch is optional.

    Files sit in ``key=value`` partition folders as the landing writes them (``run_date=.../``);
    partition values fill the matching schema columns.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


# ---------------------------------------------------------------- staged subway rows

def start_stage_subway_hourly(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                              trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Type every newly landed subway row into the staged table, exactly once."""
    typed = staging.stg_subway_hourly(landed_stream(spark, landing_dir, RAW_SUBWAY_HOURLY,
                                                    max_files_per_trigger), keep=("run_date",))
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _start(writer, trigger)


def read_staged(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows the staging stream has committed (the sink's commit log hides partial batches)."""
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- running station-hour totals

def start_station_hourly_totals(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                                trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep hourly totals per station up to date; late rows still count (no watermark)."""
    typed = staging.stg_subway_hourly(landed_stream(spark, landing_dir, RAW_SUBWAY_HOURLY,
                                                    max_files_per_trigger))
    totals = (typed.groupBy(*SUBWAY_TOTALS_KEY)
              .agg(F.sum("ridership").alias("total_ridership"), F.count(F.lit(1)).alias("row_count")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = (batch.withColumn("_batch", F.lit(batch_id).cast("long"))
                   .withColumn("event_month", F.trunc("transit_date", "month")))
        upsert_by_key(batch.sparkSession, table_dir, changed, SUBWAY_TOTALS_KEY, "event_month", "_batch")

    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(upsert))
    return _start(writer, trigger)


def read_station_hourly_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = ("transit_date date, station_complex_id string, transit_hour bigint, total_ridership bigint, "
              "row_count bigint, _batch bigint, event_month date")
    if not has_files(spark, table_dir):
        return spark.createDataFrame([], schema).drop("_batch", "event_month")
    return spark.read.schema(schema).parquet(table_dir).drop("_batch", "event_month")


# ---------------------------------------------------------------- newest-run bus merge

def start_merge_bus_hourly_latest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                                  trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert landed bus rows so each hour key holds the sums of its newest run.

    Per (key, run) running sums live in the query state, so a run split over many files still
    sums whole; a key's row is replaced only by an equal or newer run.
    """
    typed = staging.stg_bus_hourly(landed_stream(spark, landing_dir, RAW_BUS_HOURLY, max_files_per_trigger),
                                   keep=("run_date",))
    per_run = (typed.groupBy(*BUS_KEY, "run_date")
               .agg(F.sum("ridership").alias("ridership"), F.sum("transfers").alias("transfers")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = (batch.select(*BUS_KEY, "ridership", "transfers", "run_date")
                   .withColumn("event_month", F.trunc(F.to_date("transit_ts"), "month")))
        upsert_by_key(batch.sparkSession, table_dir, changed, BUS_KEY, "event_month", "run_date")

    writer = (per_run.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(upsert))
    return _start(writer, trigger)


def read_bus_hourly_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = ("transit_ts timestamp_ntz, bus_route string, fare_class_category string, payment_method string, "
              "ridership bigint, transfers bigint, run_date string, event_month date")
    if not has_files(spark, table_dir):
        return spark.createDataFrame([], schema).drop("event_month")
    return spark.read.schema(schema).parquet(table_dir).drop("event_month")


# ---------------------------------------------------------------- event-time windows

def start_windowed_borough_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                  lateness: str = "2 hours", trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ridership per borough in one-hour event-time windows, each emitted once it closes.

    A window closes when the watermark (greatest stamp seen minus ``lateness``) passes its end;
    rows older than the watermark are dropped.
    """
    typed = staging.stg_subway_hourly(landed_stream(spark, landing_dir, RAW_SUBWAY_HOURLY,
                                                    max_files_per_trigger))
    # Wall-clock stamps count as UTC, so no session's daylight saving merges or skips an hour.
    utc = F.concat(F.col("transit_ts").cast("string"), F.lit("+00:00")).cast("timestamp")
    wall = "timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds(window.{}))"
    counts = (typed.withColumn("event_time", utc)
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour"), "borough")
              .agg(F.sum("ridership").alias("ridership"), F.count(F.lit(1)).alias("rows"))
              .select(F.expr(wall.format("start")).alias("window_start"),
                      F.expr(wall.format("end")).alias("window_end"),
                      "borough", "ridership", "rows"))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _start(writer, trigger)


def read_windowed_borough_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("window_start timestamp_ntz, window_end timestamp_ntz, borough string, ridership bigint, "
              "rows bigint")
    if not has_files(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- riders of the whole network

def start_network_hours(spark: SparkSession, subway_dir: str, bus_dir: str, table_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Bring the riders of both feeds together by clock hour as they land.

    Sums are kept for each hour, feed and run, and the table holds those of the newest run, so hours that are
    landed again don't count twice.  State grows with the hours of the calendar, not with rows.
    """
    subway = staging.stg_subway_hourly(landed_stream(spark, subway_dir, RAW_SUBWAY_HOURLY), keep=("run_date",))
    bus = staging.stg_bus_hourly(landed_stream(spark, bus_dir, RAW_BUS_HOURLY), keep=("run_date",))
    columns = ["run_date", F.date_trunc("hour", "transit_ts").cast("timestamp_ntz").alias("hour_start"), "ridership"]
    both = subway.select(F.lit("subway").alias("feed"), *columns).unionByName(bus.select(F.lit("bus").alias("feed"), *columns))
    sums = both.groupBy("hour_start", "feed", "run_date").agg(F.sum("ridership").alias("ridership"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("event_month", F.trunc(F.to_date("hour_start"), "month"))
        upsert_by_key(batch.sparkSession, table_dir, changed, ["hour_start", "feed"], "event_month", "run_date")

    return _start(sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(upsert), trigger)


def read_network_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """Riders of each hour by feed, with the share of the buses."""
    schema = "hour_start timestamp_ntz, feed string, ridership bigint"
    rows = spark.read.schema(schema).parquet(table_dir) if has_files(spark, table_dir) else spark.createDataFrame([], schema)
    riders = [F.max(F.when(F.col("feed") == feed, F.col("ridership"))).alias(f"{feed}_ridership") for feed in ("subway", "bus")]
    return rows.groupBy("hour_start").agg(*riders).withColumn(
        "bus_share", safe_ratio("bus_ridership", F.col("subway_ridership") + F.col("bus_ridership")))


# ---------------------------------------------------------------- station outages

def start_station_outages(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Watch for stations without riders for more than a day.

    Every batch appends to ``<table_dir>/reports`` the outages that last and were not reported before.  A batch that
    is run again after a restart finds its own reports there and repeats none.
    """
    typed = staging.stg_subway_hourly(landed_stream(spark, landing_dir, RAW_SUBWAY_HOURLY))
    served = (typed.where("ridership > 0 and station_complex_id is not null").groupBy("station_complex_id", "transit_date")
              .agg(F.min("transit_hour").alias("first_hour"), F.max("transit_hour").alias("last_hour")))

    def report(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        changed = batch.withColumns({"_batch": F.lit(batch_id).cast("long"), "event_month": F.trunc("transit_date", "month")})
        upsert_by_key(own, f"{table_dir}/served", changed, ["station_complex_id", "transit_date"], "event_month", "_batch")
        lasting = read_station_outages(own, table_dir).where("back_at is null").drop("back_at")
        new = lasting.join(read_outage_reports(own, table_dir), ["station_complex_id", "last_served"], "left_anti")
        new.write.mode("append").parquet(f"{table_dir}/reports")

    return _start(served.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(report), trigger)


def read_outage_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """Outages as they were first reported."""
    schema, path = "station_complex_id string, last_served timestamp_ntz, hours_out bigint", f"{table_dir}/reports"
    return spark.read.schema(schema).parquet(path) if has_files(spark, path) else spark.createDataFrame([], schema)


def read_station_outages(spark: SparkSession, table_dir: str, longest_gap: int = 24) -> DataFrame:
    """Spans of more than ``longest_gap`` hours (a day at least) between a station's served hours, or since its last one."""
    schema, path = "station_complex_id string, transit_date date, first_hour bigint, last_hour bigint", f"{table_dir}/served"
    days = spark.read.schema(schema).parquet(path) if has_files(spark, path) else spark.createDataFrame([], schema)
    start_of = "cast(transit_date as timestamp_ntz) + make_dt_interval(0, cast({} as int))"
    served = days.select("station_complex_id", F.expr(start_of.format("first_hour")).alias("first"),
                         F.expr(start_of.format("last_hour")).alias("last_served"))
    newest = F.lit(served.agg(F.max("last_served").cast("string")).first()[0]).cast("timestamp_ntz")
    following = F.lead("first").over(Window.partitionBy("station_complex_id").orderBy("last_served"))
    return (served.withColumn("back_at", following)
            .withColumn("hours_out", F.timestamp_diff("HOUR", "last_served", F.coalesce("back_at", newest)))
            .where(F.col("hours_out") > longest_gap).select("station_complex_id", "last_served", "back_at", "hours_out"))
