"""Jobs that keep state across runs: stopping, resuming and rerunning give the same tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from farebox.plans import history, warehouse
from farebox.schemas import RAW_SCHEMAS
from farebox.sources.tables import read_raw

from conftest import tables_dir


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_mart_resumes_and_equals_full_rebuild(spark):
    path = tables_dir("odd")
    sub, st = read_raw(spark, path, "raw_subway_hourly"), read_raw(spark, path, "raw_stations")
    runs = sorted(r[0] for r in sub.select("run_date").distinct().collect())
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # the first run lands, then the job stops; a restart sees every run
    history.incremental_refresh(spark, sub.where(F.col("run_date") == runs[0]), st, root)
    resumed = history.incremental_refresh(spark, sub, st, root)
    again = history.incremental_refresh(spark, sub, st, root)
    from farebox.plans import marts, staging
    from farebox.sources.loading import load_latest
    full = marts.fct_hourly_station_ridership(
        marts.int_subway_peak_hours(staging.stg_subway_hourly(load_latest(sub, "raw_subway_hourly"))),
        staging.stg_stations(load_latest(st, "raw_stations")))
    assert _same(resumed, full)
    assert _same(again, full)


def test_refresh_twice_leaves_identical_tables(spark):
    path = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.table_name: r.row_count for r in warehouse.run_refresh_marts(spark, path, out_dir=out).collect()}
    fact1 = spark.read.parquet(f"{out}/marts/fct_hourly_station_ridership").collect()
    second = {r.table_name: r.row_count for r in warehouse.run_refresh_marts(spark, path, out_dir=out).collect()}
    fact2 = spark.read.parquet(f"{out}/marts/fct_hourly_station_ridership").collect()
    assert first == second and len(first) == 13
    assert sorted(map(tuple, fact1), key=str) == sorted(map(tuple, fact2), key=str)


def test_merge_same_run_twice_changes_nothing(spark):
    path = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = history.run_merge_subway_hourly_latest(spark, path, out_dir=out).collect()
    second = history.run_merge_subway_hourly_latest(spark, path, out_dir=out).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)


def _landed(spark, rows):
    """Subway rows made up for these tests, from (hour, station, riders, run date)."""
    values = {"transit_mode": "subway", "station_complex": "Elm", "borough": "Queens", "payment_method": "omny",
              "fare_class_category": "full", "transfers": "0", "latitude": "40.7", "longitude": "-73.9"}
    schema = RAW_SCHEMAS["raw_subway_hourly"]
    own = [{**values, "transit_timestamp": f"{hour}:00:00.000", "station_complex_id": station, "ridership": riders, "run_date": run}
           for hour, station, riders, run in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in own], schema)


FIRST = [("2024-05-01T08", "1", "10", "2024-06-01"), ("2024-05-01T09", "1", "20", "2024-06-01")]
NEWER = [("2024-05-01T08", "1", "11", "2024-07-01"), ("2024-06-01T08", "1", "30", "2024-07-01")]
OLDER = [("2024-05-01T08", "1", "5", "2024-05-15"), ("2024-04-01T08", "1", "7", "2024-05-15")]


def test_merge_reads_new_late_and_grown_runs_only(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/latest"
    merged = lambda rows: {(str(r.transit_ts)[:13], r.ridership, r.run_date) for r in
                           history.merge_new_runs(spark, _landed(spark, rows), path).collect()}
    assert merged([]) == set()
    assert merged(FIRST) == {("2024-05-01 08", 10, "2024-06-01"), ("2024-05-01 09", 20, "2024-06-01")}
    now = {("2024-05-01 08", 11, "2024-07-01"), ("2024-05-01 09", 20, "2024-06-01"), ("2024-06-01 08", 30, "2024-07-01"),
           ("2024-04-01 08", 7, "2024-05-15")}
    assert merged(FIRST + NEWER + OLDER) == now
    grown = [("2024-05-02T08", "1", "40", "2024-06-01")]
    assert merged(FIRST + NEWER + OLDER + grown) == now | {("2024-05-02 08", 40, "2024-06-01")}
    monkeypatch.setattr(history, "upsert_by_key", None)  # nothing is left to merge
    assert len(merged(FIRST + NEWER + OLDER + grown)) == 5


def test_late_older_run_does_not_replace_a_newer_month(spark):
    root, stations = tempfile.mkdtemp(prefix="run-", dir="/tmp"), read_raw(spark, tables_dir("sf0.001"), "raw_stations")
    refreshed = lambda rows: {(str(r.transit_date), r.transit_hour, r.total_ridership) for r in
                              history.incremental_refresh(spark, _landed(spark, rows), stations, root).collect()}
    assert refreshed([]) == set()
    assert refreshed(FIRST) == {("2024-05-01", 8, 10), ("2024-05-01", 9, 20)}
    now = {("2024-05-01", 8, 11), ("2024-06-01", 8, 30)}
    assert refreshed(FIRST + NEWER) == now
    assert refreshed(FIRST + NEWER + OLDER) == now | {("2024-04-01", 8, 7)}


def test_daily_job_resumes_after_a_stop(spark):
    from farebox.plans import daily
    path = tables_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.step: r.status for r in daily.daily_refresh(spark, path, root, stop_after="land_pages").collect()}
    assert first["land_pages"] == "done" and first["refresh_models"] == "pending"
    second = {r.step: (r.status, r.rows) for r in daily.daily_refresh(spark, path, root).collect()}
    assert second["extraction_state"][0] == "skipped" and second["quality_checks"][0] == "done"
    assert second["refresh_models"][1] == 13 and second["quality_checks"][1] == 18
    third = {r.step: r.status for r in daily.daily_refresh(spark, path, root).collect()}
    assert set(third.values()) == {"skipped"}
