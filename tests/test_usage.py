"""Places over a whole table, joins on time, slots in use and checks over a slice, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from farebox.operators.ranking import ranked
from farebox.operators.temporal import last_before, valid_at
from farebox.plans import checks, usage
from farebox.plans.warehouse import typed_subway
from farebox.sources.tables import read_raw, read_table, workspace

from conftest import tables_dir

DAY = dt.date(2024, 1, 1)


def test_places_and_running_totals_across_ranges(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 0, 0, 5, rng.randint(1, 90)])) for i in range(3000)]
    order = [F.col("n").desc(), F.col("id")]
    got = ranked(spark.createDataFrame(rows, "id long, n long").repartition(5), order, total_of="n")
    assert "SinglePartition" not in got._jdf.queryExecution().toString()
    total, running = sum(n for _, n in rows), 0
    for place, (want, r) in enumerate(zip(sorted(rows, key=lambda x: (-x[1], x[0])), got.orderBy("place").collect()), 1):
        running += want[1]
        assert (r.id, r.n, r.place, r.running_n) == (*want, place, running) and abs(r.running_share - running / total) < 1e-12
    assert ranked(spark.createDataFrame([], "id long, n long"), order, total_of="n").collect() == []


def test_versions_valid_on_a_day(spark):
    rng = random.Random(2)
    history = []
    for key in "abc":
        cuts = sorted(rng.sample(range(-20, 420), 12))
        for number, (start, end) in enumerate(zip([None, *cuts], [*cuts, None])):
            if rng.random() < 0.8:
                history.append((key, f"{key}{number}", *[None if x is None else DAY + dt.timedelta(x) for x in (start, end)]))
    rows = [(rng.choice(["a", "b", "c", "d", None]), DAY + dt.timedelta(rng.randint(0, 400))) for _ in range(400)]
    got = valid_at(spark.createDataFrame(rows, "key string, day date"),
                   spark.createDataFrame(history, "key string, name string, since date, until date"), "key", "day", "since", "until", 9)
    assert "CartesianProduct" not in got._jdf.queryExecution().toString()
    want = [(k, d, next((n for h, n, s, u in history if h == k and (s is None or s <= d) and (u is None or d < u)), None)) for k, d in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_last_event_before_with_ties_and_none(spark):
    rng = random.Random(3)
    at = lambda: dt.datetime(2024, 1, 1, rng.randint(0, 23), rng.choice([0, 30]))
    rows = [(rng.choice(["hot"] * 8 + ["b", "none", None]), at(), i) for i in range(500)]
    events = [(rng.choice(["hot", "hot", "b", "other"]), at(), i) for i in range(60)] + [("hot", None, 99)]
    got = last_before(spark.createDataFrame(rows, "key string, at timestamp_ntz, id long").repartition(6),
                      spark.createDataFrame(events, "key string, done timestamp_ntz, number long"), "key", "at", "done", "number")
    want = {i: max(((d, n) for e, d, n in events if e == k and d is not None and d <= t), default=(None, None))[1] for k, t, i in rows}
    assert {r.id: r.event and r.event.number for r in got.collect()} == want
    assert None in want.values()


def test_slots_of_any_span_come_from_stored_summaries(spark):
    path, out = tables_dir("sf0.01"), workspace(spark, "slots_test")
    rides = typed_subway(spark, path, latest=True).where("ridership > 0 and station_complex_id is not null")
    used = {}
    for r in rides.select("borough", "transit_date", "transit_hour", "station_complex_id").distinct().collect():
        used.setdefault(r.borough, {}).setdefault(r.transit_date, set()).add((r.transit_hour, r.station_complex_id))
    got = usage.active_slots_any_span(spark, path, out).collect()
    assert len(got) == 3 * sum(map(len, used.values()))
    off = []
    for r in got:
        days = (used[r.borough].get(r.transit_date - dt.timedelta(i), ()) for i in range(r.span_days))
        exact = len(set().union(*days))
        off.append((abs(r.active_slots - exact), exact))
    assert all(d <= max(2, 0.15 * n) for d, n in off)
    assert sum(d > max(1, 0.05 * n) for d, n in off) <= 0.01 * len(off)
    before = usage.versions.parts_in_force(spark, f"{out}/slot_summaries")
    usage.active_slots_any_span(spark, path, out)
    assert usage.versions.parts_in_force(spark, f"{out}/slot_summaries") == before


def test_a_slice_is_judged_like_a_table_of_its_own(spark):
    path = tables_dir("odd")
    slices = {name: workspace(spark, "slice_test", name) for name in ("stations_whole", "all_sliced")}
    for name, folder in slices.items():
        for table, where in checks.SLICE.items():
            rows = read_table(spark, path, table)
            kept = rows if name == "stations_whole" and table == "raw_stations" else rows.where(where)
            kept.write.parquet(f"{folder}/{table}.parquet")
    got = {r.check_name: (r.rows_checked, r.failures, r.status) for r in checks.quality_report_slice(spark, path).collect()}
    want = {}
    for name, folder in slices.items():
        for r in checks.quality_report(spark, folder).collect():
            if (checks.checked_table(r.check_name) == "raw_stations") == (name == "all_sliced"):
                size = read_table(spark, folder, checks.checked_table(r.check_name)).count()
                want[r.check_name] = (size, r.failures, r.status)
    assert got == want and len(got) == 18
    nothing = checks.quality_report_slice(spark, path, filters=dict.fromkeys(checks.SLICE, "false")).collect()
    assert {(r.rows_checked, r.failures, r.status) for r in nothing} == {(0, 0, "pass")}


def test_station_hours_and_values_have_every_place_once(spark):
    hours = usage.station_hours_by_load(spark, tables_dir("sf0.001"))
    last = hours.agg(F.max("place"), F.count_distinct("place"), F.max("running_share"), F.count(F.lit(1))).first()
    assert last[0] == last[1] == last[3] and last[2] == 1.0
    assert read_raw(spark, tables_dir("sf0.001"), "raw_subway_hourly").count() > 0
