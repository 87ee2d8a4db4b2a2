"""Warehouse jobs: read the raw feeds of a tables folder, build the models, write the marts.

Every job is a function ``(spark, tables_dir, ...) -> DataFrame``.  Jobs whose product is a
persistent table write it (replaced in full) under ``out_dir`` -- by default a fresh folder in the
shared checkpoint folder -- and return the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import rounded_count
from farebox.plans import marts, staging
from farebox.schemas import RAW_SCHEMAS
from farebox.sources import landing, versions
from farebox.sources.loading import load_latest, load_raw_table, with_event_month
from farebox.sources.tables import has_files, read_raw, read_table, table_path, workspace, write_table

#: The day after the last landed feed day; models are built as of this day.
FEED_AS_OF = dt.date(2025, 1, 7)


# ---------------------------------------------------------------- shared inputs

def raw(spark: SparkSession, tables_dir: str, table: str, where: str = "true") -> DataFrame:
    """Rows of a raw feed for which the filter ``where`` is true."""
    return read_raw(spark, tables_dir, table).where(where)


def latest_raw(spark: SparkSession, tables_dir: str, table: str, where: str = "true") -> DataFrame:
    """Newest-run rows of a raw feed (newest snapshot for stations)."""
    return load_latest(raw(spark, tables_dir, table, where), table)


def typed_subway(spark, tables_dir, latest: bool = False, keep: tuple[str, ...] = (), where: str = "true") -> DataFrame:
    src = (latest_raw if latest else raw)(spark, tables_dir, "raw_subway_hourly", where)
    return staging.stg_subway_hourly(src, keep)


def typed_bus(spark, tables_dir, latest: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    src = latest_raw(spark, tables_dir, "raw_bus_hourly") if latest else raw(spark, tables_dir, "raw_bus_hourly")
    return staging.stg_bus_hourly(src, keep)


def typed_daily(spark, tables_dir, latest: bool = False) -> DataFrame:
    src = latest_raw(spark, tables_dir, "raw_daily_ridership") if latest else raw(spark, tables_dir, "raw_daily_ridership")
    return staging.stg_daily_ridership(src)


def typed_bridges(spark, tables_dir, latest: bool = False, where: str = "true") -> DataFrame:
    src = (latest_raw if latest else raw)(spark, tables_dir, "raw_bridges_tunnels", where)
    return staging.stg_bridges_tunnels(src)


def typed_stations(spark, tables_dir, latest: bool = False) -> DataFrame:
    src = latest_raw(spark, tables_dir, "raw_stations") if latest else raw(spark, tables_dir, "raw_stations")
    return staging.stg_stations(src)


def by_mode(spark, tables_dir, latest: bool = False) -> DataFrame:
    return marts.int_ridership_daily_by_mode(typed_daily(spark, tables_dir, latest))


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Where a table is written: under ``out_dir``, or a fresh folder of the workspace."""
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else workspace(spark, "marts", name)


# ---------------------------------------------------------------- staging

def run_stg_subway_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_subway(spark, tables_dir)


def run_stg_bus_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_bus(spark, tables_dir)


def run_stg_daily_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_daily(spark, tables_dir)


def run_stg_bridges_tunnels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_bridges(spark, tables_dir)


def run_stg_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_stations(spark, tables_dir)


# ---------------------------------------------------------------- intermediate

def run_int_ridership_daily_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_mode(spark, tables_dir)


def run_int_station_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.int_station_daily_totals(typed_subway(spark, tables_dir))


def run_int_subway_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.int_subway_peak_hours(typed_subway(spark, tables_dir))


# ---------------------------------------------------------------- marts

def run_dim_calendar(spark: SparkSession, tables_dir: str, as_of=FEED_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """The calendar dimension; it depends on ``as_of`` only, the tables folder is not read."""
    return write_table(marts.dim_calendar(spark, as_of), output_path(spark, out_dir, "dim_calendar"))


def run_dim_stations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_table(marts.dim_stations(typed_stations(spark, tables_dir)),
                       output_path(spark, out_dir, "dim_stations"))


def run_fct_daily_ridership(spark: SparkSession, tables_dir: str, as_of=FEED_AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    fact = marts.fct_daily_ridership(by_mode(spark, tables_dir), marts.dim_calendar(spark, as_of))
    return write_table(fact, output_path(spark, out_dir, "fct_daily_ridership"))


def run_fct_hourly_station_ridership(spark: SparkSession, tables_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    fact = marts.fct_hourly_station_ridership(
        marts.int_subway_peak_hours(typed_subway(spark, tables_dir)), typed_stations(spark, tables_dir))
    return write_table(fact, output_path(spark, out_dir, "fct_hourly_station_ridership"))


def hourly_station_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly station fact as a lazy plan, without writing it."""
    return marts.fct_hourly_station_ridership(
        marts.int_subway_peak_hours(typed_subway(spark, tables_dir)), typed_stations(spark, tables_dir))


def run_fct_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.fct_monthly_trends(by_mode(spark, tables_dir))


# ---------------------------------------------------------------- loads

def _run_load(spark: SparkSession, tables_dir: str, table: str, out_dir: str | None) -> DataFrame:
    """Replace the loaded table; with nothing landed it stays as it was."""
    path = output_path(spark, out_dir, table)
    loaded = load_raw_table(spark, table_path(tables_dir, table), table, path)
    if loaded is not None:
        return loaded
    empty = load_latest(spark.createDataFrame([], RAW_SCHEMAS[table]), table)
    return spark.read.schema(empty.schema).parquet(path) if has_files(spark, path) else empty


def run_load_latest_subway_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run_load(spark, tables_dir, "raw_subway_hourly", out_dir)


def run_load_latest_bus_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run_load(spark, tables_dir, "raw_bus_hourly", out_dir)


def run_load_latest_daily_ridership(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run_load(spark, tables_dir, "raw_daily_ridership", out_dir)


def run_load_latest_bridges_tunnels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run_load(spark, tables_dir, "raw_bridges_tunnels", out_dir)


def run_load_latest_stations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run_load(spark, tables_dir, "raw_stations", out_dir)


# ---------------------------------------------------------------- full refresh

MODEL_NAMES = (
    "stg_daily_ridership", "stg_subway_hourly", "stg_bus_hourly", "stg_bridges_tunnels",
    "stg_stations", "int_ridership_daily_by_mode", "int_station_daily_totals",
    "int_subway_peak_hours", "dim_calendar", "dim_stations", "fct_daily_ridership",
    "fct_hourly_station_ridership", "fct_monthly_trends",
)
WRITTEN_MODELS = ("dim_calendar", "dim_stations", "fct_daily_ridership",
                  "fct_hourly_station_ridership", "fct_monthly_trends")
RAW_TABLES = ("raw_subway_hourly", "raw_bus_hourly", "raw_daily_ridership", "raw_bridges_tunnels",
              "raw_stations")


def refresh_models(spark: SparkSession, raw_tables: dict[str, DataFrame], out_dir: str,
                   as_of=FEED_AS_OF, view_prefix: str = "") -> dict[str, DataFrame]:
    """Rebuild every model from the given raw tables.

    Staging and intermediate models are exposed as temporary views; the dimensions and facts are
    written under ``out_dir``, replaced in full.  Returns every model by name, marts read back from
    their written tables.  The station hours are aggregated once, into the checkpoint folder.
    """
    models: dict[str, DataFrame] = {}
    models["stg_daily_ridership"] = staging.stg_daily_ridership(raw_tables["raw_daily_ridership"])
    models["stg_subway_hourly"] = staging.stg_subway_hourly(raw_tables["raw_subway_hourly"])
    models["stg_bus_hourly"] = staging.stg_bus_hourly(raw_tables["raw_bus_hourly"])
    models["stg_bridges_tunnels"] = staging.stg_bridges_tunnels(raw_tables["raw_bridges_tunnels"])
    models["stg_stations"] = staging.stg_stations(raw_tables["raw_stations"])
    models["int_ridership_daily_by_mode"] = marts.int_ridership_daily_by_mode(models["stg_daily_ridership"])
    models["int_station_daily_totals"] = marts.int_station_daily_totals(models["stg_subway_hourly"])
    models["int_subway_peak_hours"] = write_table(marts.int_subway_peak_hours(models["stg_subway_hourly"]),
                                                  workspace(spark, "int_subway_peak_hours"))
    for name in ("stg_daily_ridership", "stg_subway_hourly", "stg_bus_hourly", "stg_bridges_tunnels",
                 "stg_stations", "int_ridership_daily_by_mode", "int_station_daily_totals",
                 "int_subway_peak_hours"):
        models[name].createOrReplaceTempView(view_prefix + name)
    out = out_dir.rstrip("/")
    models["dim_calendar"] = write_table(marts.dim_calendar(spark, as_of), f"{out}/dim_calendar")
    models["dim_stations"] = write_table(marts.dim_stations(models["stg_stations"]), f"{out}/dim_stations")
    models["fct_daily_ridership"] = write_table(
        marts.fct_daily_ridership(models["int_ridership_daily_by_mode"], models["dim_calendar"]),
        f"{out}/fct_daily_ridership")
    models["fct_hourly_station_ridership"] = write_table(
        marts.fct_hourly_station_ridership(models["int_subway_peak_hours"], models["dim_stations"]),
        f"{out}/fct_hourly_station_ridership")
    models["fct_monthly_trends"] = write_table(
        marts.fct_monthly_trends(models["int_ridership_daily_by_mode"]), f"{out}/fct_monthly_trends")
    return models


def model_row_counts(models: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` of every model, as one union of lazy counts.

    A station has a daily total for each day on which it has hours, so these are counted from the hours.
    """
    station_days = models["int_subway_peak_hours"].select("transit_date", "station_complex_id", "station_complex_name").distinct()
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in {**models, "int_station_daily_totals": station_days}.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_refresh_marts(spark: SparkSession, tables_dir: str, as_of=FEED_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Nightly full refresh: newest-run raw tables, every model rebuilt, row count per model."""
    base = out_dir.rstrip("/") if out_dir else workspace(spark, "refresh")
    raw_tables = {}
    for table in RAW_TABLES:
        raw_tables[table] = write_table(load_latest(read_raw(spark, tables_dir, table), table),
                                        f"{base}/raw/{table}")
    models = refresh_models(spark, raw_tables, f"{base}/marts", as_of)
    return model_row_counts({name: models[name] for name in MODEL_NAMES})


# ---------------------------------------------------------------- landing and extraction

def _land(spark: SparkSession, tables_dir: str, dataset: str, out_dir: str | None) -> DataFrame:
    base = out_dir.rstrip("/") if out_dir else workspace(spark, "landing", dataset)
    pages = read_table(spark, tables_dir, "api_pages")
    return landing.land_pages(spark, pages, dataset, f"{base}/{dataset}", f"{base}/quarantine/{dataset}")


def run_land_subway_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _land(spark, tables_dir, "subway_hourly", out_dir)


def run_land_bus_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _land(spark, tables_dir, "bus_hourly", out_dir)


def pages_to_hourly_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land fetched subway pages, load their newest runs from the landed files and build the hourly station mart."""
    base = out_dir.rstrip("/") if out_dir else workspace(spark, "pages_to_hourly_mart")
    root = f"{base}/landing"
    landing.land_pages(spark, read_table(spark, tables_dir, "api_pages"), "subway_hourly", root, f"{base}/quarantine")
    newest = versions.newest_runs(versions.parts_in_force(spark, root))
    loaded = write_table(versions.read_parts(spark, root, newest, landing.landed_schema("subway_hourly")), f"{base}/raw_subway_hourly")
    mart = marts.fct_hourly_station_ridership(marts.int_subway_peak_hours(staging.stg_subway_hourly(loaded)),
                                              typed_stations(spark, tables_dir, latest=True))
    return write_table(mart, f"{base}/fct_hourly_station_ridership")


# ---------------------------------------------------------------- published versions

def publish_raw_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the subway feed of both years as one version per landing run and summarise every version's months.

    Each run replaces the months it landed.  All new runs are stored in one job; a version is then only a list,
    so runs that are already published cost nothing and months that a run didn't land are not copied.
    """
    root = f"{out_dir.rstrip('/')}/subway_versions" if out_dir else workspace(spark, "subway_versions")
    table = "raw_subway_hourly"
    feed = read_raw(spark, tables_dir, "raw_subway_hourly_2023").unionByName(read_raw(spark, tables_dir, table))
    published = {r[0] for r in versions.versions(spark, root).select("published_run").distinct().collect()}
    new = with_event_month(feed.where(~F.col("run_date").isin(published)) if published else feed, table)
    added = versions.write_parts(new, root)
    for run in sorted({p.run_date for p in added}):
        landed = [p for p in added if p.run_date == run]
        versions.publish(spark, root, versions.newest_runs(versions.parts_in_force(spark, root) + landed), run)
    listed = versions.versions(spark, root).where("load is not null")
    parts = {versions.Part(*r) for r in listed.select("run_date", "event_month", "load").distinct().collect()}
    months = (versions.read_parts(spark, root, parts, RAW_SCHEMAS[table]).groupBy("run_date", "event_month")
              .agg(F.count(F.lit(1)).alias("records"), F.sum(rounded_count("ridership")).alias("ridership")))
    same = (listed["run_date"] == months["run_date"]) & listed["event_month"].eqNullSafe(months["event_month"])
    return listed.join(months, same).select("version", listed["event_month"], "published_run",
                                            listed["run_date"].alias("source_run"), "records", "ridership")


def run_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.ingest_audit({t: read_raw(spark, tables_dir, t) for t in RAW_TABLES})


def run_resume_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """State of every expected month of every extraction run.

    Months that are not complete are landed again whole from the pages fetched by now, if there are any.
    """
    states = landing.month_states(read_table(spark, tables_dir, "extract_log"))
    if has_files(spark, table_path(tables_dir, "api_pages")):
        root = f"{out_dir.rstrip('/')}/landing" if out_dir else workspace(spark, "resume_backfill")
        landing.land_months(read_table(spark, tables_dir, "api_pages"), root, landing.months_to_refetch(states))
    return states


def run_extract_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.run_report(read_table(spark, tables_dir, "extract_log"))


def run_quarantine_bad_hourly_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw subway rows into a clean table and a quarantine table; returns the quarantine."""
    root = f"{out_dir.rstrip('/')}/subway_validation" if out_dir else workspace(spark, "subway_validation")
    raw_df = read_raw(spark, tables_dir, "raw_subway_hourly")
    return staging.split_bad_rows(raw_df, root)[1]
