"""From fetched pages to loaded tables and checks, on pages made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from farebox.plans import checks, daily, history, warehouse
from farebox.schemas import RAW_SCHEMAS
from farebox.sources.tables import read_raw, read_table, workspace

from conftest import tables_dir

PAGE = ("page_id long, dataset string, request_url string, run_date string, month_start string, attempt int, "
        "fetched_at timestamp_ntz, http_status int, body string")


def page(number, url, body, run="2025-01-02", month="2024-05-01", attempt=1):
    return (number, "subway_hourly", url, run, month, attempt, dt.datetime(2025, 1, 2, 8, number), 200, body)


def records(*rides, month="2024-05"):
    return json.dumps([{"transit_timestamp": f"{month}-03T08:00:00.000", "station_complex_id": "1",
                        "station_complex": "Elm", "ridership": str(r)} for r in rides])


def test_mart_counts_newest_landed_runs(spark):
    source = workspace(spark, "mart_test")
    pages = [page(1, "a", records(1)), page(2, "a", records(3, 3), run="2025-01-06"), page(3, "b", records(9, month="2024-06")),
             page(4, "c", "[{", run="2025-01-06", month="2024-06-01")]
    spark.createDataFrame(pages, PAGE).write.parquet(f"{source}/api_pages.parquet")
    stations = [("1", "M", "2025-01-02"), ("1", "Q", "2025-01-06"), ("1", "Bk", "2025-01-06")]
    schema = RAW_SCHEMAS["raw_stations"]
    spark.createDataFrame([tuple({"complex_id": i, "borough": b, "run_date": r}.get(f.name) for f in schema)
                           for i, b, r in stations], schema).write.parquet(f"{source}/raw_stations.parquet")
    got = sorted((r.transit_date.month, r.total_ridership, r.borough) for r in warehouse.pages_to_hourly_mart(spark, source).collect())
    assert got == [(5, 6, "Bk"), (5, 6, "Q"), (6, 9, "Bk"), (6, 9, "Q")]


def test_a_month_with_missing_or_unreadable_pages_keeps_its_rows(spark):
    """Made-up feed: May is fetched whole, June lacks its last page, July has an unreadable one, August ends empty."""
    source, root = workspace(spark, "daily_source"), workspace(spark, "daily_test")
    rides = [("2024-05", 1), ("2024-05", 2), ("2024-06", 3), ("2024-06", 4), ("2024-07", 5), ("2024-08", 6), ("2024-09", 7)]
    schema = RAW_SCHEMAS["raw_subway_hourly"]
    given = [{"transit_timestamp": f"{m}-03T08:00:00.000", "station_complex_id": "1", "ridership": str(n), "run_date": "2025-01-02"}
             for m, n in rides]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in given], schema).write.parquet(f"{source}/raw_subway_hourly.parquet")
    pages = [page(1, "a", records(10, 11, 12)), page(2, "b", "[]"),
             page(3, "c", records(30, month="2024-06"), month="2024-06-01"),
             page(4, "d", records(50, month="2024-07"), month="2024-07-01"), page(5, "e", "[{", month="2024-07-01"),
             page(6, "f", "[]", month="2024-07-01"), page(7, "g", "[]", month="2024-08-01")]
    daily.land_feeds(spark, spark.createDataFrame(pages, PAGE), root)
    rows = daily.landed_rows(spark, source, root, "raw_subway_hourly").collect()
    got = sorted((r.transit_timestamp[:7], int(r.ridership)) for r in rows)
    assert got == [("2024-05", 10), ("2024-05", 11), ("2024-05", 12), *rides[2:]]
    assert [r.page_id for r in spark.read.parquet(f"{root}/quarantine/subway_hourly").collect()] == [5]


def test_history_goes_on_from_the_stored_one(spark):
    stations = read_raw(spark, tables_dir("odd"), "raw_stations")
    source, out = workspace(spark, "history_source"), workspace(spark, "history_out")
    first = stations.agg(F.min("run_date")).first()[0]
    stations.where(F.col("run_date") == first).write.parquet(f"{source}/1/raw_stations.parquet")
    stations.where(F.col("run_date") > first).write.parquet(f"{source}/2/raw_stations.parquet")
    history.run_station_history_scd2(spark, f"{source}/1", out)
    got = history.run_station_history_scd2(spark, f"{source}/2", out)
    want = history.station_history(stations)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_an_unreadable_count_fails_only_the_checks_that_read_it(spark):
    path, source = tables_dir("sf0.001"), workspace(spark, "checks_source")
    for table in ("raw_stations", "raw_bridges_tunnels", "extract_log"):
        read_table(spark, path, table).write.parquet(f"{source}/{table}.parquet")
    rows = read_raw(spark, path, "raw_subway_hourly")
    broken = rows.limit(1).withColumn("ridership", F.lit("many")).withColumn("transit_mode", F.lit("subway"))
    rows.unionByName(broken).write.parquet(f"{source}/raw_subway_hourly.parquet")
    report = {r.check_name: r for r in checks.quality_report(spark, source).collect()}
    assert len(report) == 18
    assert report["check_ridership_range"].status == "error" and report["check_ridership_range"].failures is None
    assert report["check_station_constraints"].status != "error" and report["check_payment_method_values"].status != "error"
    gate = {r.check_name: (r.failures, r.status) for r in checks.quality_gate(spark, source).collect()}
    assert gate["check_ridership_range"] == (None, "error") and gate["check_station_routes_not_blank"][1] != "error"
