"""Queries without reference SQL against brute force, held-out accuracy and their plans."""

from __future__ import annotations

import math
from collections import defaultdict, deque

from pyspark.sql import functions as F

from farebox.catalog import jobs
from farebox.plans import forecast, marts, network, reports, staging, warehouse
from farebox.schemas import RAW_STATIONS
from farebox.sources.tables import read_raw

from conftest import tables_dir


def _stations(spark, rows):
    names = RAW_STATIONS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_STATIONS)


def _python_components(routes: dict[str, list[str]]):
    by_line = defaultdict(set)
    for c, lines in routes.items():
        for line in lines:
            by_line[line].add(c)
    comp = {}
    for start in sorted(routes):
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            c = todo.pop()
            for line in routes[c]:
                for d in by_line[line]:
                    if d not in seen:
                        seen.add(d)
                        todo.append(d)
        for c in seen:
            comp[c] = min(seen)
    return comp


def _python_hops(routes, hub):
    by_line = defaultdict(set)
    for c, lines in routes.items():
        for line in lines:
            by_line[line].add(c)
    dist = {hub: 0}
    q = deque([hub])
    while q:
        c = q.popleft()
        for line in routes[c]:
            for d in by_line[line]:
                if d not in dist:
                    dist[d] = dist[c] + 1
                    q.append(d)
    return dist


def test_components_and_hops_match_brute_force(spark):
    # a chain of complexes linked line by line, an island, a complex with no line, and a listed-twice complex
    rows = [{"complex_id": "10", "daytime_routes": "A", "run_date": "r"},
            {"complex_id": "11", "daytime_routes": "A B", "run_date": "r"},
            {"complex_id": "12", "daytime_routes": "B  C ", "run_date": "r"},
            {"complex_id": "13", "daytime_routes": "C", "run_date": "r"},
            {"complex_id": "13", "daytime_routes": "D", "run_date": "r"},
            {"complex_id": "14", "daytime_routes": "D", "run_date": "r"},
            {"complex_id": "20", "daytime_routes": "X", "run_date": "r"},
            {"complex_id": "21", "daytime_routes": "X", "run_date": "r"},
            {"complex_id": "30", "daytime_routes": "", "run_date": "r"},
            {"complex_id": "31", "daytime_routes": None, "run_date": "r"}]
    st = _stations(spark, rows)
    routes = defaultdict(list)
    for r in rows:
        routes[r["complex_id"]] += [p for p in (r["daytime_routes"] or "").split(" ") if p]
    want = _python_components(routes)
    got = {r.complex_id: (r.component, r.size) for r in network.route_components(st).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    assert got["14"][1] == 5 and got["30"] == ("30", 1)
    hops = {r.complex_id: r.hops for r in
            network.hops_from(st.select("complex_id").distinct(), network.line_edges(st), "10").collect()}
    py = _python_hops(routes, "10")
    assert hops == {c: py.get(c) for c in routes}
    none = network.hops_from(st.select("complex_id").distinct(), network.line_edges(st), "99")
    assert none.where(F.col("hops").isNotNull()).count() == 0


def test_nearest_station_matches_brute_force(spark):
    path = tables_dir("sf0.001")
    positions = network.complex_positions(reports.newest_stations(spark, path)).collect()
    got = {r.complex_id: (r.nearest_id, r.distance_mi) for r in network.run_nearest_station(spark, path).collect()}

    def dist(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a.lat, a.lon, b.lat, b.lon))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 3961 * math.asin(math.sqrt(min(1.0, h)))

    for a in positions[:60]:
        best = min(((dist(a, b), b.complex_id) for b in positions if b.complex_id != a.complex_id))
        assert got[a.complex_id][0] == best[1]
        assert math.isclose(got[a.complex_id][1], best[0], rel_tol=1e-9, abs_tol=1e-9)


def test_approximate_quantiles_within_rank_error(spark):
    path = tables_dir("sf0.001")
    approx = {r.station_complex_id: r for r in reports.approx_station_hourly_quantiles(spark, path).collect()}
    typed = (staging.stg_subway_hourly(read_raw(spark, path, "raw_subway_hourly"))
             .where(F.col("station_complex_id").isNotNull() & F.col("ridership").isNotNull()))
    values = defaultdict(list)
    for r in typed.select("station_complex_id", "ridership").collect():
        values[r[0]].append(r[1])
    assert set(values) == set(approx)
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[sid].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(approx[sid], name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{sid} {name} not a station value"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approximate_distinct_within_five_percent(spark):
    path = tables_dir("sf0.01")
    approx = reports.approx_active_station_hours(spark, path)
    typed = staging.stg_subway_hourly(read_raw(spark, path, "raw_subway_hourly")).where("ridership > 0")
    exact = (typed.groupBy(F.trunc("transit_date", "month").alias("month_start"), "borough")
             .agg(F.count(F.lit(1)).alias("rows_exact"),
                  F.count_distinct(F.coalesce("station_complex_id", F.lit("\u0000null")), "transit_ts").alias("exact")))
    joined = approx.join(exact, [approx.month_start == exact.month_start,
                                 approx.borough.eqNullSafe(exact.borough)]).collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert r.rows == r.rows_exact
        assert abs(r.active_station_hours - r.exact) <= 0.05 * r.exact


def test_forecast_beats_flat_mean_on_held_out_days(spark):
    path = tables_dir("sf0.01")
    scores = forecast.backtest(warehouse.by_mode(spark, path, latest=True)).collect()
    assert len(scores) == 7
    for s in scores:
        assert s.held_out_days == 28
        assert s.model_mae < s.flat_mae
    out = forecast.run_forecast_daily_ridership(spark, path)
    assert out.count() == 7 * 28
    assert out.where(F.col("forecast_ridership").isNull()).count() == 0


def test_forecast_beats_last_week_in_ordinary_weeks(spark):
    modes = warehouse.by_mode(spark, tables_dir("sf0.01"), latest=True).where("ride_date < '2024-10-01'")
    scores = forecast.backtest(modes).collect()
    assert len(scores) == 7 and all(s.model_mae < s.last_week_mae for s in scores)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_and_push_filters(spark):
    path = tables_dir("sf0.001")
    for name in ("fct_hourly_station_ridership", "borough_hourly_profile", "check_hourly_sequence_gaps",
                 "station_share_of_borough", "compare_runs_hourly"):
        plan = _plan(jobs()[name](spark, path))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    stg = _plan(staging.stg_subway_hourly(read_raw(spark, path, "raw_subway_hourly")))
    assert "PushedFilters: [IsNotNull(transit_timestamp)]" in stg


def test_dimension_joins_broadcast_and_unpivot_scans_once(spark):
    path = tables_dir("sf0.001")
    hourly = _plan(warehouse.hourly_station_fact(spark, path))
    assert "BroadcastHashJoin" in hourly and "SortMergeJoin" not in hourly
    daily = _plan(marts.fct_daily_ridership(warehouse.by_mode(spark, path),
                                            marts.dim_calendar(spark, warehouse.FEED_AS_OF)))
    assert "BroadcastHashJoin" in daily
    by_mode = _plan(warehouse.by_mode(spark, path))
    assert by_mode.count("FileScan parquet") == 1
    latest = _plan(warehouse.latest_raw(spark, path, "raw_subway_hourly"))
    assert "BroadcastHashJoin" in latest and "Window" not in latest


def test_grid_fill_is_complete(spark):
    path = tables_dir("sf0.001")
    grid = reports.station_hour_grid_fill(spark, path)
    typed = staging.stg_subway_hourly(read_raw(spark, path, "raw_subway_hourly"))
    stations = typed.where(F.col("station_complex_id").isNotNull()).select("station_complex_id").distinct().count()
    lo, hi = typed.agg(F.min("transit_date"), F.max("transit_date")).first()
    assert grid.count() == stations * ((hi - lo).days + 1) * 24
    assert grid.agg(F.sum("ridership")).first()[0] == \
        typed.where(F.col("station_complex_id").isNotNull()).agg(F.sum("ridership")).first()[0]


def test_fused_station_checks_equal_each_check(spark):
    from farebox.plans import checks
    for folder in ("sf0.001", "odd"):
        path = tables_dir(folder)
        subset = {n: checks.CHECKS[n] for n in checks.STATION_PROFILE_CHECKS}
        fused = {r.check_name: r.failures for r in checks.station_profile_failures(spark, path).collect()}
        single = {r.check_name: r.failures for r in checks.quality_summary(spark, path, subset, fuse=False).collect()}
        assert fused == single, folder
        subset = {n: checks.CHECKS[n] for n in checks.BOROUGH_PROFILE_CHECKS}
        fused = {r.check_name: r.failures for r in checks.borough_profile_failures(spark, path).collect()}
        single = {r.check_name: r.failures for r in checks.quality_summary(spark, path, subset, fuse=False).collect()}
        assert fused == single, folder
        everything = {r.check_name: r.failures for r in checks.quality_summary(spark, path).collect()}
        one_by_one = {r.check_name: r.failures for r in checks.quality_summary(spark, path, fuse=False).collect()}
        assert everything == one_by_one and len(everything) == 18, folder


def test_grid_nearest_equals_all_pairs(spark):
    # made-up points: a dense cluster, exact ties, a far-away point and one near the antimeridian
    pts = [("a", 40.70, -73.90), ("b", 40.701, -73.901), ("c", 40.7005, -73.9005), ("d", 40.70, -73.8995),
           ("e", 40.80, -73.95), ("f", 40.80, -73.95), ("g", 10.0, 20.0), ("h", 10.5, 20.0),
           ("i", 0.0, 179.999), ("j", 0.0, -179.999), ("k", 89.9, 0.0), ("l", 89.9, 90.0)]
    positions = spark.createDataFrame(pts, "complex_id string, lat double, lon double")
    grid = {r.complex_id: (r.nearest_id, r.distance_mi) for r in network.nearest_by_grid(positions).collect()}
    brute = {r.complex_id: (r.nearest_id, r.distance_mi)
             for r in network.nearest(network.pair_distances(positions)).collect()}
    assert grid == brute
    path = tables_dir("odd")
    real = network.complex_positions(reports.newest_stations(spark, path))
    got = sorted(map(tuple, network.nearest_by_grid(real).collect()))
    want = sorted(map(tuple, network.nearest(network.pair_distances(real)).collect()))
    assert got == want
