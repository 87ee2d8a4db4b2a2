"""Staging, models, loads and merges on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.merge import read_partitioned, upsert_by_key
from farebox.plans import history, marts, staging
from farebox.schemas import RAW_BRIDGES_TUNNELS, RAW_DAILY_RIDERSHIP, RAW_STATIONS, RAW_SUBWAY_HOURLY
from farebox.sources.loading import load_latest, load_raw_table


def subway_rows(spark, rows):
    """Raw subway rows from dicts; unspecified fields are NULL."""
    names = RAW_SUBWAY_HOURLY.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SUBWAY_HOURLY)


def _rows(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_hourly_counts_round_half_away_from_zero(spark):
    raw = subway_rows(spark, [
        {"transit_timestamp": "2024-01-07T08:00:00.000", "ridership": v, "transfers": "0"}
        for v in ["12.0", "2.5", "2.4", "-2.5", None]])
    got = [r.ridership for r in staging.stg_subway_hourly(raw).collect()]
    assert got == [12, 3, 2, -3, None]


def test_stamps_are_wall_clock_in_any_session_zone(spark):
    # 02:00 on this day does not exist in New York local time; the feed's wall clock keeps it.
    raw = subway_rows(spark, [{"transit_timestamp": "2024-03-10T02:00:00.000"},
                              {"transit_timestamp": None}])
    out = staging.stg_subway_hourly(raw).collect()
    assert len(out) == 1
    assert (out[0].transit_hour, out[0].day_of_week, out[0].transit_date) == (2, 1, dt.date(2024, 3, 10))
    assert out[0].transit_ts == dt.datetime(2024, 3, 10, 2, 0)


def test_unreadable_hourly_count_fails_the_job(spark):
    raw = subway_rows(spark, [{"transit_timestamp": "2024-01-07T08:00:00.000", "ridership": "twelve"}])
    with pytest.raises(Exception):
        staging.stg_subway_hourly(raw).collect()


@pytest.mark.parametrize("bad", ["12.0", ""])
def test_daily_counts_must_be_plain_integers(spark, bad):
    raw = _rows(spark, RAW_DAILY_RIDERSHIP, [{"date": "2024-01-07T00:00:00.000",
                                              "subways_total_estimated_ridership": bad}])
    with pytest.raises(Exception):
        staging.stg_daily_ridership(raw).collect()


def test_station_accessibility_is_strict(spark):
    raw = _rows(spark, RAW_STATIONS, [{"complex_id": str(i), "ada": a} for i, a in enumerate(["1", "0", "2", None])])
    assert [r.is_ada_accessible for r in staging.stg_stations(raw).orderBy("station_complex_id").collect()] == \
        [True, False, False, False]


def test_bridges_keep_weekday_as_sent(spark):
    raw = _rows(spark, RAW_BRIDGES_TUNNELS, [
        {"plaza": "21", "collection_date": "2024-01-07T00:00:00.000", "day_of_week": "4", "holiday": "1",
         "total": "10", "class_1": "5", "class_2": None, "class_3": "1"},
        {"plaza": "22", "collection_date": None, "total": "3"}])
    out = staging.stg_bridges_tunnels(raw).collect()
    assert len(out) == 1 and out[0].day_of_week == 4 and out[0].class_2_vehicles is None


def test_by_mode_gives_seven_rows_per_day_even_all_null(spark):
    raw = _rows(spark, RAW_DAILY_RIDERSHIP, [{"date": "2024-01-07T00:00:00.000"}])
    out = marts.int_ridership_daily_by_mode(staging.stg_daily_ridership(raw)).collect()
    assert len(out) == 7
    assert {r.transport_mode for r in out} == {"Subway", "Bus", "LIRR", "Metro-North", "SIR", "Access-A-Ride",
                                              "Bridges & Tunnels"}
    assert all(r.ridership is None for r in out)


def test_monthly_trends_count_rows_not_calendar_days(spark):
    schema = "ride_date date, transport_mode string, ridership bigint, pct_pre_pandemic double"
    rows = [(dt.date(2024, 1, 2), "Subway", 100, 0.5), (dt.date(2024, 1, 3), "Subway", 300, 1.0),
            (dt.date(2024, 1, 4), "Subway", None, None)]
    out = marts.fct_monthly_trends(spark.createDataFrame(rows, schema)).collect()
    assert [(r.monthly_ridership, r.avg_pct_pre_pandemic, r.days_in_month) for r in out] == [(400, 0.75, 3)]


def test_daily_fact_keeps_days_outside_the_calendar(spark):
    schema = "ride_date date, transport_mode string, ridership bigint, pct_pre_pandemic double"
    rows = [(dt.date(2019, 12, 31), "Bus", 1, None), (dt.date(2025, 1, 7), "Bus", 2, None),
            (dt.date(2024, 1, 6), "Bus", 3, None)]
    cal = marts.dim_calendar(spark, dt.date(2025, 1, 7))
    out = {r.ride_date: r for r in marts.fct_daily_ridership(spark.createDataFrame(rows, schema), cal).collect()}
    assert out[dt.date(2019, 12, 31)].day_name is None and out[dt.date(2025, 1, 7)].year is None
    assert (out[dt.date(2024, 1, 6)].day_name, out[dt.date(2024, 1, 6)].is_weekend) == ("Saturday", True)


def test_calendar_length_and_names(spark):
    cal = marts.dim_calendar(spark, dt.date(2026, 3, 28))
    assert cal.count() == 2278
    last = cal.orderBy(F.col("date_day").desc()).first()
    assert last.date_day == dt.date(2026, 3, 27) and last.month_name == "March"


def test_peak_periods_and_hourly_fact_join(spark):
    raw = subway_rows(spark, [
        {"transit_timestamp": f"2024-01-07T{h:02d}:00:00.000", "station_complex_id": sid,
         "station_complex": name, "ridership": "1"}
        for h in (0, 6, 7, 9, 10, 16, 17, 19, 20, 23) for sid, name in (("1", "A"), ("1", "A "), ("9", "Z"))])
    peak = marts.int_subway_peak_hours(staging.stg_subway_hourly(raw))
    labels = {r.transit_hour: r.time_period for r in peak.collect()}
    assert labels == {0: "Overnight", 6: "Overnight", 7: "AM Peak", 9: "AM Peak", 10: "Midday", 16: "Midday",
                      17: "PM Peak", 19: "PM Peak", 20: "Evening", 23: "Evening"}
    assert peak.count() == 30  # one id under two spellings gives two groups
    stations = staging.stg_stations(_rows(spark, RAW_STATIONS, [
        {"complex_id": "1", "borough": "M", "latitude": "40.7", "longitude": "-73.9"},
        {"complex_id": "1", "borough": "M", "latitude": "40.7", "longitude": "-73.9"}]))
    fact = marts.fct_hourly_station_ridership(peak, stations)
    assert fact.where("station_complex_id = '1'").count() == 40  # listed twice: two rows each
    unknown = fact.where("station_complex_id = '9'").collect()
    assert len(unknown) == 10 and all(r.borough is None and r.latitude is None for r in unknown)
    assert fact.agg(F.sum("total_ridership")).first()[0] == 50


def test_newest_run_per_month(spark):
    raw = subway_rows(spark, [
        {"transit_timestamp": "2024-01-01T00:00:00.000", "run_date": "2025-01-02"},
        {"transit_timestamp": "2024-01-01T00:00:00.000", "run_date": "2025-01-06"},
        {"transit_timestamp": "2024-01-02T00:00:00.000", "run_date": "2025-01-06"},
        {"transit_timestamp": "2024-01-02T00:00:00.000", "run_date": "2025-01-06"},
        {"transit_timestamp": "2024-02-02T00:00:00.000", "run_date": "2025-01-02"},
        {"transit_timestamp": None, "run_date": "2025-01-02"},
        {"transit_timestamp": None, "run_date": "2025-01-01"}])
    out = load_latest(raw, "raw_subway_hourly")
    assert out.count() == 5
    again = load_latest(out.drop("event_month"), "raw_subway_hourly")
    assert again.count() == 5
    assert out.where(F.col("event_month").isNull()).select("run_date").collect()[0][0] == "2025-01-02"


def test_load_leaves_table_alone_without_files(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = f"{work}/table"
    spark.createDataFrame([("x",)], "a string").write.parquet(target)
    assert load_raw_table(spark, f"{work}/empty_landing", "raw_subway_hourly", target) is None
    assert spark.read.parquet(target).count() == 1


def test_load_all_runs_keeps_every_row(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = subway_rows(spark, [{"transit_timestamp": "2024-01-01T00:00:00.000", "run_date": "2025-01-02"},
                              {"transit_timestamp": "2024-01-01T00:00:00.000", "run_date": "2025-01-06"},
                              {"transit_timestamp": "2024-01-02T00:00:00.000", "run_date": "2025-01-06"}])
    raw.write.parquet(f"{work}/landing")
    latest = load_raw_table(spark, f"{work}/landing", "raw_subway_hourly", f"{work}/t1")
    every = load_raw_table(spark, f"{work}/landing", "raw_subway_hourly", f"{work}/t2", runs="all")
    assert (latest.count(), every.count()) == (2, 3)


def test_upsert_newest_version_wins_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    schema = "k string, v bigint, ver string, p string"
    first = spark.createDataFrame([("a", 1, "r1", "m1"), (None, 2, "r1", "m1"), ("c", 3, "r1", "m2")], schema)
    upsert_by_key(spark, path, first, ["k"], "p", "ver")
    second = spark.createDataFrame([("a", 10, "r2", "m1"), (None, 20, "r2", "m1"), ("d", 4, "r2", "m1")], schema)
    upsert_by_key(spark, path, second, ["k"], "p", "ver")
    upsert_by_key(spark, path, second, ["k"], "p", "ver")
    older = spark.createDataFrame([("a", 99, "r0", "m1")], schema)
    upsert_by_key(spark, path, older, ["k"], "p", "ver")
    got = sorted(((r.k or ""), r.v, r.ver) for r in read_partitioned(spark, path, first.schema).collect())
    assert got == [("", 20, "r2"), ("a", 10, "r2"), ("c", 3, "r1"), ("d", 4, "r2")]


def test_station_history_merge_equals_batch_history(spark):
    rows = []
    for run, routes, present in (("2025-01-01", "A", True), ("2025-01-02", "A C", True),
                                 ("2025-01-03", "A C", False), ("2025-01-04", "A C", True)):
        if present:
            rows.append({"complex_id": "1", "daytime_routes": routes, "run_date": run, "chunk": "c"})
        rows.append({"complex_id": "2", "daytime_routes": "B", "run_date": run, "chunk": "c"})
    rows.append({"complex_id": "2", "daytime_routes": "Z", "run_date": "2025-01-04", "chunk": "a"})
    st = _rows(spark, RAW_STATIONS, rows)
    batch = history.station_history(st)
    inc = spark.createDataFrame([], batch.schema)
    for run in ("2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04"):
        inc = history.merge_station_snapshot(inc, st.where(F.col("run_date") == run), run)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, inc.select(*batch.columns).collect()))
    one = sorted((r.valid_from, r.valid_to) for r in batch.where("complex_id = '1'").collect())
    assert one == [("2025-01-01", "2025-01-02"), ("2025-01-02", "2025-01-03"), ("2025-01-04", None)]
    # complex 2 is listed twice in the newest snapshot; the row first by the other columns wins
    assert batch.where("complex_id = '2' and is_current").first().daytime_routes == "B"


def test_quarantine_reasons_in_order(spark):
    raw = subway_rows(spark, [
        {"transit_timestamp": None, "ridership": "x"},
        {"transit_timestamp": "2024-02-30T00:00:00.000"},
        {"transit_timestamp": "2024-02-03 00:00:00"},
        {"transit_timestamp": "2024-02-03T00:00:00.000", "station_complex_id": None, "ridership": "-1"},
        {"transit_timestamp": "2024-02-03T00:00:00.000", "station_complex_id": "1", "ridership": "1e3"},
        {"transit_timestamp": "2024-02-03T00:00:00.000", "station_complex_id": "1", "transfers": "-0.5"},
        {"transit_timestamp": "2024-02-03T00:00:00.000", "station_complex_id": "1", "ridership": "+2.5"}])
    got = [r[0] for r in raw.select(staging.subway_row_problem(raw)).collect()]
    assert got == ["missing_timestamp", "bad_timestamp", "bad_timestamp", "missing_station", "bad_count",
                   "negative_count", None]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean, bad = staging.split_bad_rows(raw, work)
    assert clean.count() + bad.count() == raw.count() and clean.count() == 1


def test_types_of_typed_subway(spark):
    out = staging.stg_subway_hourly(subway_rows(spark, [{"transit_timestamp": "2024-01-07T08:00:00.000"}]))
    types = dict((f.name, f.dataType) for f in out.schema.fields)
    assert types["transit_ts"] == T.TimestampNTZType() and types["transit_hour"] == T.LongType()
    assert types["latitude"] == T.DoubleType()


def test_error_class_is_spark_error(spark):
    raw = subway_rows(spark, [{"transit_timestamp": "not a stamp"}])
    with pytest.raises(PySparkException):
        staging.stg_subway_hourly(raw).collect()
