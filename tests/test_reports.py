"""Reports on a few hand-made rows: ties, missing values, empty denominators and repeated stations."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.plans import checks, history, reports
from farebox.schemas import RAW_SCHEMAS
from farebox.sources.tables import workspace


def _tables(spark, **tables: list[dict]) -> str:
    """A tables folder with these rows; columns that a row leaves out are NULL."""
    folder = workspace(spark, "cases")
    for name, rows in tables.items():
        schema = RAW_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _ride(station: str | None, riders: str | None, hour: str = "2024-05-06T08", method: str | None = "omny", borough: str = "Queens",
          run: str = "2025-01-02") -> dict:
    return {"station_complex_id": station, "station_complex": station, "ridership": riders, "transfers": "0", "transit_mode": "subway",
            "transit_timestamp": f"{hour}:00:00.000", "payment_method": method, "borough": borough, "run_date": run,
            "fare_class_category": "full"}


def _found(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_top_stations_keep_ties_and_leave_out_unknown_counts(spark):
    path = _tables(spark, raw_subway_hourly=[_ride("Ash", "4"), _ride("Elm", "9.5"), _ride("Oak", "10"), _ride("Fir", None), _ride(None, "99")])
    assert _found(reports.top_stations_by_month(spark, path, top=2), "station_complex_id", "monthly_ridership", "rank") == [
        ("Elm", 10, 1), ("Oak", 10, 1)]


def test_busiest_hour_is_the_earliest_of_equal_ones(spark):
    path = _tables(spark, raw_subway_hourly=[_ride("Elm", "5", "2024-05-06T17"), _ride("Elm", "2", "2024-05-06T08"),
                                             _ride("Elm", "3", "2024-05-06T08"), _ride("Oak", "0"), _ride("Fir", None)])
    assert _found(reports.busiest_hour_per_station(spark, path), "station_complex_id", "peak_hour", "peak_ridership", "peak_share") == [
        ("Elm", 8, 5, 0.5), ("Oak", 8, 0, None)]


def test_shares_without_riders_are_unknown(spark):
    path = _tables(spark, raw_subway_hourly=[_ride("Elm", "3"), _ride("Elm", "1", method="MetroCard "), _ride("Oak", "2", method=None),
                                             _ride("Fir", "0", borough="Bronx"), _ride("Yew", None, borough="Bronx")])
    assert _found(reports.payment_mix_by_borough_month(spark, path), "borough", "omny_ridership", "metrocard_ridership",
                  "other_ridership", "omny_share") == [("Bronx", 0, 0, 0, None), ("Queens", 3, 1, 2, 0.5)]
    assert _found(reports.station_share_of_borough(spark, path), "station_complex_id", "station_ridership", "share") == [
        ("Elm", 4, pytest.approx(2 / 3)), ("Fir", 0, None), ("Oak", 2, pytest.approx(1 / 3)), ("Yew", 0, None)]


def test_runs_differ_by_added_removed_and_changed_hours(spark):
    old = [_ride("Elm", "5"), _ride("Oak", "5"), _ride("Fir", "5"), _ride("Yew", None)]
    new = [_ride("Elm", "5"), _ride("Oak", "6"), _ride("Ash", "1"), _ride("Yew", None)]
    path = _tables(spark, raw_subway_hourly=old + [r | {"run_date": "2025-01-06"} for r in new])
    assert _found(history.run_compare_runs_hourly(spark, path), "station_complex_id", "old_ridership", "new_ridership", "status") == [
        ("Ash", None, 1, "added"), ("Fir", 5, None, "removed"), ("Oak", 5, 6, "changed")]


def test_hour_grid_tells_no_rows_from_no_riders(spark):
    path = _tables(spark, raw_subway_hourly=[_ride("Elm", "5"), _ride("Elm", "2"), _ride("Oak", None, "2024-05-07T23"), _ride(None, "1", "2024-05-08T00")])
    grid = reports.station_hour_grid_fill(spark, path)
    assert grid.count() == 2 * 3 * 24
    assert _found(grid.where("has_data"), "station_complex_id", "transit_date", "transit_hour", "ridership") == [
        ("Elm", dt.date(2024, 5, 6), 8, 7), ("Oak", dt.date(2024, 5, 7), 23, 0)]
    assert grid.where("not has_data and ridership <> 0").count() == 0


def test_mart_rows_count_every_listing_of_a_station(spark):
    path = _tables(spark, raw_subway_hourly=[_ride("Elm", "5"), _ride("Elm", "2"), _ride("Oak", "1", "2024-05-07T08"), _ride(None, "1", "2024-05-08T08")],
                   raw_stations=[{"complex_id": "Elm"}, {"complex_id": "Oak"}, {"complex_id": "Oak"}, {"complex_id": "Oak"}, {"complex_id": None}])
    assert _found(checks.check_mart_fewer_rows(spark, path), "transit_date_a", "count_our_model", "count_comparison_model", "row_count_delta") == [
        (dt.date(2024, 5, 6), 1, 2, 0), (dt.date(2024, 5, 7), 3, 1, 2), (dt.date(2024, 5, 8), 1, 1, 1)]


def test_texts_that_only_look_like_numbers_are_no_counts(spark):
    for text in ("NaN", "12d", "many"):
        path = _tables(spark, raw_subway_hourly=[_ride("Elm", text)])
        with pytest.raises(Exception):
            reports.top_stations_by_month(spark, path).collect()


def _day(date: str, riders: str | None) -> dict:
    return {"date": f"{date}T00:00:00.000", "subways_total_estimated_ridership": riders, "run_date": "2025-01-02"}


def test_daily_estimates_against_last_week_and_last_year(spark):
    path = _tables(spark, raw_daily_ridership=[_day("2023-05-01", "10"), _day("2024-05-01", "20"), _day("2024-05-03", None), _day("2024-05-08", "40")])
    rolling = reports.rolling_7day_mode_ridership(spark, path).where("transport_mode = 'Subway' and ride_date > '2024-05-02'")
    assert _found(rolling, "ridership", "rolling_7d_ridership", "days_in_window", "rolling_7d_avg") == [(40, 40, 1, 40.0), (None, 20, 1, 20.0)]
    yearly = reports.mode_yoy_monthly(spark, path).where("transport_mode in ('Subway', 'Bus') and month_start > '2024-01-01'")
    assert _found(yearly, "transport_mode", "monthly_ridership", "prior_year_ridership", "yoy_ratio") == [
        ("Bus", None, None, None), ("Subway", 60, 10, 6.0)]


def _toll(plaza: str, date: str, total: str | None, weekday: str, holiday: str = "0") -> dict:
    return {"plaza": plaza, "collection_date": f"{date}T00:00:00.000", "total": total, "class_1": "1", "day_of_week": weekday,
            "holiday": holiday, "run_date": "2025-01-02"}


def test_bridge_weeks_begin_on_monday_and_holidays_need_both_averages(spark):
    path = _tables(spark, raw_bridges_tunnels=[_toll("21", "2024-05-05", "10", "1"), _toll("21", "2024-05-06", "20", "2"), _toll("21", "2024-05-12", None, "1"),
                                               _toll("21", "2024-05-27", "30", "2", "1"), _toll("22", "2024-05-27", "30", "2", "1")])
    weeks = reports.bridges_weekly_traffic(spark, path).where("plaza = '21' and week_start < '2024-05-20'")
    assert _found(weeks, "week_start", "total_traffic", "days", "missing_totals") == [
        (dt.date(2024, 4, 29), 10, 1, 0), (dt.date(2024, 5, 6), 20, 2, 1)]
    assert _found(reports.bridges_holiday_effect(spark, path), "plaza", "holiday_days", "weekday_days", "holiday_ratio") == [
        ("21", 1, 1, 1.5), ("22", 1, 0, None)]
