"""Station reports on small rows, and the laws of station day types."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from farebox.plans import reports, stations
from farebox.plans.warehouse import typed_subway
from farebox.schemas import RAW_SCHEMAS
from farebox.sources.tables import workspace

from conftest import tables_dir


def test_closures_end_with_a_rider_or_with_the_data(spark):
    day = lambda n: dt.date(2024, 2, 25) + dt.timedelta(n)
    rows = [("a", day(0), 5), ("a", day(3), 0), ("a", day(8), 2), ("a", day(15), 1), ("b", day(9), 4), ("b", day(10), None),
            ("c", day(2), 0), ("d", day(17), 1)]
    rides = spark.createDataFrame(rows, "station_complex_id string, transit_date date, ridership long")
    got = sorted(map(tuple, stations.closures(rides).collect()))
    assert got == [("a", day(1), day(7), 7, True), ("b", day(10), day(17), 8, False)]


def test_clean_names(spark):
    names = [("Elm  St -\tOak ",), ("Café",), (" \n",), (None,)]
    got = spark.createDataFrame(names, "name string").select(stations.clean_name("name")).collect()
    assert [r[0] for r in got] == ["Elm St-Oak", "Café", None, None]


def test_stations_are_nearest_to_their_own_type(spark):
    path = tables_dir("sf0.01")
    first = {r.station_complex_id: r.station_type for r in stations.station_day_types(spark, path).collect()}
    again = {r.station_complex_id: r.station_type for r in stations.station_day_types(spark, path).collect()}
    assert first == again and set(first.values()) == {1, 2, 3, 4, 5}
    profile = {s: np.zeros(24) for s in first}
    hours = typed_subway(spark, path, latest=True).groupBy("station_complex_id", "transit_hour").agg(F.sum("ridership").alias("n"))
    for r in hours.where("n is not null").collect():
        if r.station_complex_id in profile:
            profile[r.station_complex_id][r.transit_hour] = r.n
    ids = sorted(first)
    points = np.array([profile[s] / profile[s].sum() for s in ids])
    types = np.array([first[s] for s in ids])
    centres = np.array([points[types == t].mean(axis=0) for t in range(1, 6)])
    away = ((points[:, None] - centres) ** 2).sum(axis=2)
    own = away[np.arange(len(ids)), types - 1]
    assert (own <= away.min(axis=1) + 1e-12).mean() >= 0.99
    assert own.sum() <= 0.95 * ((points - points.mean(axis=0)) ** 2).sum()


def test_only_records_that_the_first_run_lacked_are_late(spark):
    schema = RAW_SCHEMAS["raw_bus_hourly"]
    source = workspace(spark, "late_test")
    rides = [("r1", "1"), ("r1", "2"), ("r2", "1"), ("r2", "2"), ("r2", "2"), ("r2", "3")]
    rows = [{"transit_timestamp": "2024-05-03T08:00:00.000", "ridership": n, "run_date": run} for run, n in rides]
    for table in ("raw_subway_hourly", "raw_bus_hourly", "raw_daily_ridership", "raw_bridges_tunnels"):
        given = rows if table == "raw_bus_hourly" else []
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in given],
                              schema if given else RAW_SCHEMAS[table]).write.parquet(f"{source}/{table}.parquet")
    got = sorted((r.run_date, r.rows, r.late_rows, r.late_share) for r in reports.late_landing_report(spark, source).collect())
    assert got == [("r1", 2, 0, 0.0), ("r2", 4, 2, 0.5)]
