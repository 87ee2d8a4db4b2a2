"""Flows between stations against plain balancing, and riders diverted by closures on small rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.plans import flows, network, reports
from farebox.plans.warehouse import typed_subway

from conftest import tables_dir


def test_flows_equal_plain_balancing(spark):
    path = tables_dir("odd")
    points = sorted(network.complex_positions(reports.newest_stations(spark, path)).collect())
    lat, lon = np.radians([[p.lat, p.lon] for p in points]).T
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    miles = 2 * 3961 * np.arcsin(np.sqrt(half))
    np.fill_diagonal(miles, miles.max())
    riders = {}
    for r in typed_subway(spark, path, latest=True).groupBy("station_complex_id", "transit_hour").agg(
            F.sum("ridership").alias("n")).where("n is not null").collect():
        riders[r.station_complex_id, r.transit_hour] = r.n
    total = lambda hours: np.array([sum(riders.get((p.complex_id, h), 0) for h in hours) for p in points], float)
    out, back = total((7, 8, 9)), total((17, 18, 19))
    origins, targets = np.flatnonzero(out > 0), np.flatnonzero(back > 0)
    weight = np.exp(-miles / 5)[np.ix_(origins, targets)]
    leave, arrive = out[origins], back[targets] * out[origins].sum() / back[targets].sum()
    a = np.ones(len(origins))
    for _ in range(200):
        b = arrive / (a @ weight)
        a = leave / (weight @ b)
    want = a[:, None] * weight * b
    got = {(r.origin_id, r.destination_id): r.flow for r in flows.estimate_station_flows(spark, path).collect()}
    assert len(got) == want.size > 0
    found = np.array([[got[points[o].complex_id, points[t].complex_id] for t in targets] for o in origins])
    assert np.allclose(found, want, rtol=1e-5, atol=0)


def test_flows_of_few_stations(spark):
    columns = "complex_id string, lat double, lon double"
    leave = spark.createDataFrame([("a", 6)], "origin_id string, departures long")
    arrive = spark.createDataFrame([("a", 2), ("b", 1)], "destination_id string, arrivals long")
    two = flows.trip_weights(spark.createDataFrame([("a", 40.0, -73.0), ("b", 40.1, -73.0)], columns))
    assert sorted((r.destination_id, round(r.flow, 5)) for r in flows.balanced_flows(two, leave, arrive).collect()) == [
        ("a", 4.0), ("b", 2.0)]
    one = flows.trip_weights(spark.createDataFrame([("a", 40.0, -73.0)], columns))
    assert [r.flow for r in flows.balanced_flows(one, leave, arrive.where("arrivals = 2")).collect()] == [pytest.approx(6.0)]
    assert flows.balanced_flows(two, leave, arrive.where("false")).isEmpty()
    assert flows.balanced_flows(two, leave.where("false"), arrive).isEmpty()


def test_diverted_riders_are_daily_means(spark):
    day = lambda n: dt.date(2024, 2, 25) + dt.timedelta(n)
    rides = spark.createDataFrame(
        [("a", day(2), 9), ("a", day(11), 9), ("b", day(0), 3), ("b", day(2), 6), ("b", day(3), 40), ("b", day(10), 40),
         ("b", day(11), 7), ("c", day(5), 8), ("c", day(6), None)], "station_complex_id string, transit_date date, ridership long")
    closed = spark.createDataFrame([("a", day(3), day(10), 8, True), ("x", day(3), day(10), 8, True)],
                                   "station_complex_id string, closed_from date, closed_to date, days long, reopened boolean")
    near = spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.7), ("a", "d", 0.9), ("b", "a", 0.5)],
                                 "complex_id string, nearest_id string, distance_mi double")
    got = sorted(map(tuple, flows.diverted(rides, closed, near).collect()))
    assert got == [("a", day(3), day(10), "b", 0.5, 10.0, 3.0, 10 / 3), ("a", day(3), day(10), "c", 0.7, 1.0, 0.0, None),
                   ("a", day(3), day(10), "d", 0.9, 0.0, 0.0, None)]


def test_several_nearest_equal_all_pairs(spark):
    positions = network.complex_positions(reports.newest_stations(spark, tables_dir("odd")))
    got = {}
    for r in network.nearest_by_grid(positions, count=3).collect():
        got.setdefault(r.complex_id, []).append((r.distance_mi, r.nearest_id))
    want = {}
    for r in network.pair_distances(positions).collect():
        want.setdefault(r.complex_id_a, []).append((r.distance_mi, r.complex_id_b))
        want.setdefault(r.complex_id_b, []).append((r.distance_mi, r.complex_id_a))
    assert {c: sorted(near) for c, near in got.items()} == {c: sorted(near)[:3] for c, near in want.items()}
    two = positions.orderBy("complex_id").limit(2)
    assert network.nearest_by_grid(two, count=3).count() == 2
