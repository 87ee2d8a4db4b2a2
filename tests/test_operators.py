"""Generic transforms and quality checks on small hand-made transit tables: each check passes and fails."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from farebox.operators import quality as Q
from farebox.operators import transforms as T


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_date_spine_counts_boundaries(spark):
    days = [r[0] for r in T.date_spine(spark, "day", "2024-02-27", "2024-03-02").collect()]
    assert days == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert [r[0] for r in T.date_spine(spark, "quarter", "2024-01-01", "2024-06-01").collect()] == [dt.date(2024, 1, 1)]
    lengths = {"week": ("2024-05-05", "2024-05-06"), "month": ("2024-01-31", "2024-02-01"), "year": ("2023-12-31", "2024-01-01"),
               "hour": ("2024-05-01T07:59:00", "2024-05-01T08:01:00")}
    assert all(T.spine_length(part, *span) == 1 for part, span in lengths.items())
    with pytest.raises(ValueError):
        T.date_spine(spark, "day", "2024-03-02", "2024-02-27")


def test_deduplicate_keeps_the_newest_landing(spark):
    df = spark.createDataFrame([("M15", "old", 10), ("M15", "new", 12), (None, "kept", 3), ("Q58", None, None)],
                               "route string, note string, landed long")
    newest = T.deduplicate(df, ["route"], [F.col("landed").desc_nulls_last()])
    assert _rows(newest) == _rows(df.where("note is null or note <> 'old'"))


def test_union_takes_the_type_seen_first(spark):
    subway = spark.createDataFrame([("Elm", "7")], "place string, riders string")
    bus = spark.createDataFrame([("M15", 5)], "route string, RIDERS long")
    both = T.union_relations([subway, bus], names=["subway", "bus"])
    assert both.dtypes == [("_source_relation", "string"), ("place", "string"), ("riders", "string"), ("route", "string")]
    assert _rows(both) == [("bus", None, "5", "M15"), ("subway", "Elm", "7", None)]
    assert T.union_relations([subway, bus], exclude=["Place"], source_column_name=None).columns == ["riders", "route"]
    with pytest.raises(ValueError):
        T.union_relations([subway, bus], include=["route"], exclude=["place"])


def test_union_by_pattern_finds_views(spark):
    for year in (2022, 2023):
        spark.createDataFrame([(year,)], "year long").createOrReplaceTempView(f"tolls_of_{year}")
    assert _rows(T.union_by_pattern(spark, "TOLLS_of_%")) == [("tolls_of_2022", 2022), ("tolls_of_2023", 2023)]
    with pytest.raises(ValueError):
        T.union_by_pattern(spark, "ferries_of_%")


def test_pivot_absent_cell_is_zero_and_callers_name_columns(spark):
    df = spark.createDataFrame([("Elm", "omny"), ("Elm", "fair fare's"), ("Oak", "omny"), ("Oak", "omny")], "station string, paid string")
    pivoted = T.pivot(df, ["station"], "paid", ["omny", "fair fare's"], names=["tapped", "reduced"])
    assert _rows(pivoted) == [("Elm", 1, 1), ("Oak", 2, 0)] and pivoted.columns == ["station", "tapped", "reduced"]


def test_unpivot_keeps_nulls_and_writes_booleans(spark):
    df = spark.createDataFrame([("Elm", "A C", True), ("Oak", None, False)], "station string, lines string, lift boolean")
    assert _rows(T.unpivot(df, exclude=["station"])) == [("Elm", "lift", "true"), ("Elm", "lines", "A C"),
                                                         ("Oak", "lift", "false"), ("Oak", "lines", None)]


def test_column_values_ranks_with_null_as_a_value(spark):
    df = spark.createDataFrame([(f,) for f in ("senior", "full", None, "full", "student", None)], "fare string")
    ranked = sorted(map(tuple, T.column_values(df, "fare").collect()), key=lambda r: r[2])
    assert ranked == [(None, 2, 1), ("full", 2, 2), ("senior", 1, 3), ("student", 1, 4)]
    assert T.column_values(df, "fare", max_records=3).count() == 3


def test_normalize_columns(spark):
    df = spark.createDataFrame([("", "Elm", " ")], "Lines string, Stop string, Notes string")
    clean = T.normalize_columns(df, exclude=["STOP"], prefix="raw_", suffix="_text")
    assert clean.columns == ["raw_Lines_text", "raw_Notes_text"] and _rows(clean) == [(None, " ")]


def test_surrogate_key_is_the_md5_of_the_joined_text(spark):
    df = spark.createDataFrame([("611", None, 8)], "station string, method string, hour long")
    marked, empty = df.select(T.surrogate_key(["station", "method", "hour"]),
                              T.surrogate_key(["station", "method", "hour"], nulls_as_empty=True)).first()
    assert empty == hashlib.md5(b"611--8").hexdigest()
    assert marked == hashlib.md5(b"611-<null>-8").hexdigest()


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(40, 10), (7, None), (None, None), (9, 0)], "riders long, transfers long")
    got = df.select(T.safe_add("riders", "transfers"), T.safe_subtract("riders", "transfers"), T.safe_divide("riders", "transfers"))
    assert list(map(tuple, got.collect())) == [(50, 30, 4.0), (7, 7, None), (0, 0, None), (9, 9, None)]


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(v,) for v in (-0.5, 0.0, 49.9, 50.0, 199.0, 200.0, 900.0, None)], "riders double")
    assert [r[0] for r in df.select(T.width_bucket("riders", 0, 200, 4)).collect()] == [0, 1, 1, 2, 4, 5, 5, None]


def test_haversine_against_python(spark):
    p = (40.7580, -73.9855, 40.6413, -73.7781)
    df = spark.createDataFrame([p], "a double, b double, c double, d double")
    got_mi, got_km = df.select(T.haversine_distance("a", "b", "c", "d"),
                               T.haversine_distance("a", "b", "c", "d", "km")).first()
    la1, lo1, la2, lo2 = map(math.radians, p)
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    want = 2 * 3961 * math.asin(math.sqrt(min(1.0, h)))
    assert math.isclose(got_mi, want, rel_tol=1e-12) and math.isclose(got_km, want * 1.60934, rel_tol=1e-12)
    with pytest.raises(ValueError):
        T.haversine_distance("a", "b", "c", "d", "ft")


def test_url_parts(spark):
    # made-up addresses of a feed
    urls = ["https://data.transit.test:8443/feeds/hourly.json?$limit=50000&$offset=", "data.transit.test?$limit=1",
            "http://data.transit.test/feeds/", "android-app://test.transit.rider/home", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = df.select(T.url_host("u"), T.url_path("u"), T.url_parameter("u", "$limit"), T.url_parameter("u", "$offset")).collect()
    assert tuple(got[0]) == ("data.transit.test:8443", "feeds/hourly.json", "50000", None)
    assert tuple(got[1]) == ("data.transit.test", "", "1", None)
    assert tuple(got[2]) == ("data.transit.test", "feeds/", None, None)
    assert got[3][0] == "test.transit.rider" and tuple(got[4]) == (None,) * 4


# ---------------------------------------------------------------- checks


def test_accepted_range(spark):
    hours = spark.createDataFrame([(-1,), (0,), (12,), (23,), (24,), (None,)], "hour long")
    assert _rows(Q.accepted_range(hours, "hour", 0, 23)) == [(-1,), (24,)]
    assert Q.accepted_range(hours, "hour", 0, 23, inclusive=False).count() == 4
    assert _rows(Q.accepted_range(hours, "hour", min_value=0)) == [(-1,)]


def test_expression_is_true(spark):
    tolls = spark.createDataFrame([(10, 7, 3), (9, 7, 3), (None, 7, 3)], "total long, cars long, trucks long")
    assert _rows(Q.expression_is_true(tolls, "total >= cars + trucks")) == [(9, 7, 3)]
    assert Q.expression_is_true(tolls, "> 7", column="cars").count() == 3


def test_not_empty_string(spark):
    # made-up values: blank text with tabs and line breaks, and real text with inner spaces
    df = spark.createDataFrame([("",), (" \t\n",), (None,), ("A C",)], "lines string")
    assert Q.not_empty_string(df, "lines").count() == 2
    assert Q.not_empty_string(df, "lines", trim_whitespace=False).count() == 1


def test_not_accepted_values(spark):
    df = spark.createDataFrame([("omny",), ("OMNY",), ("OMNY",), (None,)], "method string")
    assert _rows(Q.not_accepted_values(df, "method", ["OMNY", "cash"])) == [("OMNY",)]
    assert Q.not_accepted_values(df, "method", ["cash"]).count() == 0


def test_at_least_one(spark):
    df = spark.createDataFrame([("Elm", None), ("Elm", 4), ("Oak", None)], "station string, riders long")
    assert _rows(Q.at_least_one(df, "riders", by=["station"])) == [("Oak", 0)]
    assert Q.at_least_one(df, "riders").count() == 0
    assert Q.at_least_one(df.where("station = 'Ash'"), "riders").count() == 1


def test_not_constant(spark):
    df = spark.createDataFrame([("Elm", 5), ("Elm", 5), ("Oak", 5), ("Oak", 6), ("Ash", None)], "station string, riders long")
    assert _rows(Q.not_constant(df, "riders", by=["station"])) == [("Elm", 1)]
    assert Q.not_constant(df, "riders").count() == 0


def test_not_null_proportion(spark):
    df = spark.createDataFrame([(40.7,), (40.8,), (None,), (40.6,)], "latitude double")
    assert Q.not_null_proportion(df, "latitude", at_least=0.75).count() == 0
    assert _rows(Q.not_null_proportion(df, "latitude", at_least=0.8)) == [(0.75,)]
    assert Q.not_null_proportion(df, "latitude", at_least=0.1, at_most=0.7).count() == 1


def test_unique_combination(spark):
    df = spark.createDataFrame([("Elm", 7), ("Elm", 8), ("Oak", 7), (None, 7), (None, 7)], "station string, hour long")
    assert _rows(Q.unique_combination_of_columns(df, ["station", "hour"])) == [(None, 7)]
    assert Q.unique_combination_of_columns(df, ["station"]).count() == 2


def test_recency(spark):
    df = spark.createDataFrame([("Elm", dt.datetime(2024, 5, 7, 6)), ("Oak", dt.datetime(2024, 5, 1, 6))],
                               "station string, seen timestamp_ntz")
    late = lambda *limit: [r.station for r in Q.recency(df, "seen", *limit, "2024-05-08 06:00:00", by=["station"]).collect()]
    assert late("day", 7) == [] and late("day", 6) == ["Oak"] and sorted(late("hour", 23)) == ["Elm", "Oak"]


def test_row_count_checks_default_and_strict(spark):
    raw = spark.createDataFrame([("Elm",), ("Elm",), ("Oak",), ("Ash",)], "station string")
    typed = raw.where("station <> 'Ash'")
    assert _rows(Q.equal_rowcount(raw, typed, by=["station"]).select("station_a", "diff_count")) == [("Ash", None), ("Elm", 0), ("Oak", 0)]
    assert ("Ash", 1) in _rows(Q.equal_rowcount(raw, typed, by=["station"], strict=True).select("station_a", "diff_count"))
    assert Q.equal_rowcount(raw, typed).first().diff_count == 1
    surplus = lambda a, b, **options: _rows(Q.fewer_rows_than(a, b, **options).select("row_count_delta"))
    assert surplus(typed, raw) == [(0,)] and surplus(raw, typed) == [(1,)] and surplus(raw, raw) == [(1,)]
    assert surplus(raw, typed.limit(0), by=["station"]) == [(None,)] * 3
    assert surplus(raw, typed.limit(0), by=["station"], strict=True) == [(1,), (1,), (2,)]


def test_relationships_where(spark):
    rides = spark.createDataFrame([("611",), ("611",), ("999",), (None,)], "station string")
    listed = spark.createDataFrame([("611", "M"), ("10", "Q")], "complex string, borough string")
    assert _rows(Q.relationships_where(rides, "station", listed, "complex")) == [("999", None)]
    assert Q.relationships_where(rides, "station", listed, "complex", from_condition="station < '9'").count() == 0
    assert Q.relationships_where(rides, "station", listed, "complex", to_condition="borough = 'Q'").count() == 3


def test_equality_with_precision(spark):
    first = spark.createDataFrame([("Elm", 40.70001), ("Oak", 40.8), ("Oak", 40.8)], "station string, latitude double")
    second = spark.createDataFrame([("Elm", 40.70002), ("Oak", 40.8)], "station string, latitude double")
    assert Q.equality(first, second, precision=4).count() == 0
    moved = Q.equality(first, second)
    assert _rows(moved) == [("a_minus_b", "Elm", 40.70001), ("b_minus_a", "Elm", 40.70002)]
    assert moved.agg(Q.equality_failures()).first()[0] == 2


def test_cardinality_equality(spark):
    rides = spark.createDataFrame([("Elm",), ("Elm",), (None,)], "station string")
    stops = spark.createDataFrame([(None,), ("Elm",), ("Elm",)], "stop string")
    assert Q.cardinality_equality(rides, "station", stops, "stop").count() == 0
    assert _rows(Q.cardinality_equality(rides, "station", stops.distinct(), "stop")) == [("Elm", 1), ("Elm", 2)]


def test_page_offsets_in_steps(spark):
    pages = spark.createDataFrame([("May", 0), ("May", 500), ("May", 1500), ("June", 500), ("June", 500)], "month string, first_row long")
    assert _rows(Q.sequential_values(pages, "first_row", interval=500, by=["month"])) == [("June", 500, 500), ("May", 1500, 500)]


def test_counted_gaps_equal_a_window_over_all_rows(spark):
    midnight = dt.datetime(2024, 3, 9)
    hours = [20, 21, 22, 23, 24, 26, 26, 26, 27, 51, 52, 52]
    rows = [(s, midnight + dt.timedelta(hours=h)) for s in ("Elm", None) for h in hours] + [("Oak", None), ("Oak", None), ("Oak", midnight)]
    df = spark.createDataFrame(rows, "station string, seen timestamp_ntz")
    counted = Q.sequential_gaps(df, "seen", datepart="hour", by=["station"])
    assert _rows(counted) == _rows(Q.sequential_values(df, "seen", datepart="hour", by=["station"])) and counted.count() == 10


def test_mutually_exclusive_ranges(spark):
    day = lambda d: dt.date(2024, 5, d)
    closures = spark.createDataFrame([("Elm", day(1), day(4)), ("Elm", day(4), day(4)), ("Elm", day(4), day(8)),
                                      ("Oak", day(1), day(6)), ("Oak", day(3), None)], "station string, shut date, open date")
    found = lambda df, **rules: [r.partition_by_col for r in Q.mutually_exclusive_ranges(df, "shut", "open", ["station"], **rules).collect()]
    assert sorted(found(closures)) == ["Elm", "Oak", "Oak"]
    assert found(closures.where("station = 'Elm'"), zero_length_range_allowed=True) == []
    assert found(closures.where("station = 'Elm'"), zero_length_range_allowed=True, gaps="required") == ["Elm", "Elm"]


def test_column_constraints(spark):
    df = spark.createDataFrame([("611", "M"), ("611", "Bk"), (None, "X"), ("10", None)], "complex string, borough string")
    found = {(r.test, r.value, r.n) for r in Q.column_constraints(df, "complex", not_null=True, unique=True).collect()}
    assert found == {("not_null", None, 1), ("unique", "611", 2)}
    assert [(r.value, r.n) for r in Q.column_constraints(df, "borough", accepted_values=["M", "Bk"]).collect()] == [("X", 1)]


def test_check_summary(spark):
    late = spark.createDataFrame([("Elm",), ("Oak",)], "station string")
    assert tuple(Q.check_summary("late stations", late).first()) == ("late stations", 2, "fail")
    assert tuple(Q.check_summary("late stations", late.limit(0)).first()) == ("late stations", 0, "pass")
