"""How stations are used: busiest hours, slots in use over any span, rides with the station as it was, and where rows came from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.ranking import ranked
from farebox.operators.temporal import last_before, valid_at
from farebox.plans import staging
from farebox.plans.warehouse import raw, typed_subway
from farebox.schemas import DATASET_TABLE, STAMP_COLUMN
from farebox.sources import versions
from farebox.sources.loading import with_event_month
from farebox.sources.tables import broadcast_small_by_key, read_raw, read_table, workspace

#: Days over which slots in use are counted.
SPANS = (7, 28, 91)
_SUMMARY = "borough string, transit_date date, slots binary, run_date string, event_month date"


def station_hours_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station-hour with riders, busiest first, with the running share of all riders."""
    hours = (typed_subway(spark, tables_dir, latest=True).where("station_complex_id is not null")
             .groupBy("transit_date", "transit_hour", "station_complex_id").agg(F.sum("ridership").alias("ridership"))
             .where("ridership > 0"))
    order = [F.col("ridership").desc(), F.col("transit_date"), F.col("transit_hour"), F.col("station_complex_id")]
    return ranked(hours, order, total_of="ridership").select(
        "transit_date", "transit_hour", "station_complex_id", "ridership", "place", "running_ridership", "running_share")


def daily_rides_with_station(rides: DataFrame, history: DataFrame) -> DataFrame:
    """Daily riders per station with the attributes in ``history(complex_id, ..., valid_from, valid_to)`` of that day.

    Riders of stations without a valid version are kept, with null attributes; rides without a station id are not.
    """
    daily = (rides.where("station_complex_id is not null").groupBy("transit_date", "station_complex_id")
             .agg(F.sum("ridership").alias("daily_ridership")))
    return valid_at(daily, history.withColumnRenamed("complex_id", "station_complex_id"), "station_complex_id",
                    "transit_date", "valid_from", "valid_to")


def trace_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows by feed, run, file and moment, with the last extraction that had finished before they landed."""
    tables = [(d, t) for d, t in DATASET_TABLE.items() if STAMP_COLUMN[t]] + [("subway_hourly", "raw_subway_hourly_2023")]
    group = ["dataset", "run_date", "chunk", "landed_at"]
    landed = reduce(DataFrame.unionByName, [
        read_raw(spark, tables_dir, t).select(F.lit(d).alias("dataset"), "run_date", "chunk", "landed_at") for d, t in tables])
    landed = landed.groupBy(*group).agg(F.count(F.lit(1)).alias("records"))
    log = read_table(spark, tables_dir, "extract_log").where("status = 'done' and finished_at is not null")
    finished = log.select("dataset", "log_id", "run_id", "run_date", F.col("finished_at").cast("timestamp_ntz").alias("finished_at"))
    traced = last_before(landed, finished, "dataset", "landed_at", "finished_at", "log_id")
    return traced.select(*group, "records", "event.log_id", "event.run_id", "event.finished_at",
                         (F.col("event.run_date") == F.col("run_date")).alias("same_run"))


def refresh_slot_summaries(spark: SparkSession, feed: DataFrame, root: str) -> None:
    """Keep one summary per borough and day of the station and hour slots with riders.

    A summary is a sketch of a few kilobytes that can be merged with others.  Only months whose newest run is not
    summarised yet are read, and their summaries are replaced whole.
    """
    landed = with_event_month(feed, "raw_subway_hourly")
    newest = landed.groupBy("event_month").agg(F.max("run_date").alias("run_date")).collect()  # one row per month
    standing = versions.parts_in_force(spark, root)
    done = {(p.run_date, p.event_month) for p in standing}
    new = [(r.run_date, r.event_month) for r in newest if r.event_month is not None and (r.run_date, r.event_month) not in done]
    if not new:
        return
    months = broadcast_small_by_key(spark.createDataFrame(new, "run_date string, event_month date"))
    rides = staging.stg_subway_hourly(landed.join(months, ["run_date", "event_month"], "left_semi"), keep=("run_date", "event_month"))
    slot = F.concat_ws("@", "transit_hour", "station_complex_id")
    summaries = (rides.where("ridership > 0 and station_complex_id is not null")
                 .groupBy("borough", "transit_date", "run_date", "event_month").agg(F.hll_sketch_agg(slot).alias("slots")))
    added = versions.write_parts(summaries, root)
    replaced = {month for _, month in new}
    versions.publish(spark, root, [p for p in standing if p.event_month not in replaced] + added)


def active_slots(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """About how many slots each borough used in the days up to each of its dates, from the stored summaries alone."""
    def up_to_date(days: int) -> Window:
        return Window.partitionBy("borough").orderBy(F.unix_date("transit_date")).rangeBetween(1 - days, 0)

    counted = summaries.withColumns({f"_{days}": F.hll_sketch_estimate(F.hll_union_agg("slots").over(up_to_date(days))) for days in spans})
    counts = [F.struct(F.lit(days).cast("long").alias("span_days"), F.col(f"_{days}").alias("active_slots")) for days in spans]
    return counted.select("borough", "transit_date", F.inline(F.array(*counts)))


def active_slots_any_span(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Slots in use over a week, a month and a quarter, answered from summaries that are kept up to date."""
    root = f"{out_dir.rstrip('/')}/slot_summaries" if out_dir else workspace(spark, "slot_summaries")
    refresh_slot_summaries(spark, raw(spark, tables_dir, "raw_subway_hourly"), root)
    schema = spark.createDataFrame([], _SUMMARY).schema
    return active_slots(versions.read_current(spark, root, schema))
