"""Jobs that keep state: hand-made pages, merges, loads and quarantined rows."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.operators.merge import upsert_by_key
from farebox.plans import warehouse
from farebox.schemas import RAW_SCHEMAS
from farebox.sources.tables import workspace


def test_merge_keeps_one_row_per_key_and_null_partitions(spark):
    path, schema = workspace(spark, "merge_test"), "k int, v int, run string, part string"
    merge = lambda rows: upsert_by_key(spark, path, spark.createDataFrame(rows, schema), ["k"], "part", "run")
    merge([(1, 1, "a", "x"), (1, 2, "b", "x"), (2, 5, "a", None)])
    merge([(3, 7, "a", None), (1, 9, "a", "x")])
    assert sorted(map(tuple, spark.read.schema(schema).parquet(path).select("k", "v").collect())) == [(1, 2), (2, 5), (3, 7)]


def test_a_merge_stopped_while_replacing_loses_nothing(spark, monkeypatch):
    path, schema = workspace(spark, "merge_test"), "k int, v int, run string, part string"
    merge = lambda rows: upsert_by_key(spark, path, spark.createDataFrame(rows, schema), ["k"], "part", "run")
    merge([(1, 1, "a", "x"), (2, 2, "a", "x")])

    def stop_after_deleting(df, path, partition_col):
        df.limit(0).write.mode("overwrite").partitionBy(partition_col).parquet(path)
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr("farebox.operators.merge.replace_partitions", stop_after_deleting)
        with pytest.raises(InterruptedError):
            merge([(2, 3, "b", "x")])
    merge([(4, 4, "b", "y")])
    assert sorted(map(tuple, spark.read.schema(schema).parquet(path).select("k", "v").collect())) == [(1, 1), (2, 3), (4, 4)]


def test_feeds_with_only_good_or_no_rows(spark):
    source, out = workspace(spark, "tables"), workspace(spark, "out")
    schema = RAW_SCHEMAS["raw_subway_hourly"]
    good = {"transit_timestamp": "2024-05-01T00:00:00.000", "ridership": "3", "transfers": "0", "run_date": "2025-01-02",
            "borough": "Queens", "station_complex_id": "1", "latitude": "40.7", "longitude": "-73.9", "transit_mode": "subway",
            "station_complex": "Elm", "payment_method": "omny", "fare_class_category": "full"}
    table = f"{source}/raw_subway_hourly.parquet"
    spark.createDataFrame([tuple(good.get(f.name) for f in schema)], schema).write.parquet(table)
    assert warehouse.run_quarantine_bad_hourly_rows(spark, source).count() == 0
    assert warehouse.run_load_latest_subway_hourly(spark, source, out).count() == 1
    nothing = workspace(spark, "nothing")
    spark.createDataFrame([], "a int").write.parquet(f"{nothing}/other")
    assert warehouse.run_load_latest_subway_hourly(spark, nothing, out).count() == 1
