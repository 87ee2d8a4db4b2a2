"""Loading landed runs into raw tables.

Every extraction run lands the months it fetched; a month landed by several runs must count once.
The load keeps, for each event month, only the rows of the newest run that landed it.  The newest
run per month is a tiny aggregate (one row per month), found with a partial aggregation over two
pruned columns and applied with a broadcast semi join, so the large table is never sorted or
windowed as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import month_of_text
from farebox.schemas import RAW_SCHEMAS, STAMP_COLUMN
from farebox.sources.tables import broadcast_small_by_key, has_files, write_table


def with_event_month(raw: DataFrame, table: str) -> DataFrame:
    """Add ``event_month``: first day of the month written in the row's stamp text."""
    stamp = STAMP_COLUMN[table]
    month = month_of_text(stamp) if stamp else F.lit(None).cast("date")
    return raw.withColumn("event_month", month)


def latest_run_per_month(landed: DataFrame) -> DataFrame:
    """Rows of ``landed`` (with ``event_month``) whose run is the newest landing of their month.

    Rows with a NULL month form one month of their own.  Run dates (``YYYY-MM-DD``) are compared as
    dates, a fixed-width value, so the per-month maximum stays a hash aggregation (a maximum over
    text would make Spark sort the whole table).
    """
    run = F.to_date("run_date")
    newest = (landed.groupBy("event_month").agg(F.max(run).alias("_newest_run"))
              .withColumnRenamed("event_month", "_month"))
    newest = broadcast_small_by_key(newest)  # one row per event month
    cond = (landed["event_month"].eqNullSafe(newest["_month"])
            & (F.to_date(landed["run_date"]) == newest["_newest_run"]))
    return landed.join(newest, cond, "left_semi")


def latest_snapshot(stations: DataFrame) -> DataFrame:
    """Rows of the newest station snapshot (greatest run_date), unchanged."""
    newest = broadcast_small_by_key(stations.agg(F.max("run_date").alias("_newest_run")))  # one row
    return stations.join(newest, stations["run_date"] == newest["_newest_run"], "left_semi")


def load_latest(raw: DataFrame, table: str) -> DataFrame:
    """Newest-run rows of a raw feed; dated feeds gain ``event_month``."""
    if STAMP_COLUMN[table] is None:
        return latest_snapshot(raw)
    return latest_run_per_month(with_event_month(raw, table))


def load_raw_table(spark: SparkSession, landed_path: str, table: str, target_path: str,
                   runs: str = "latest") -> DataFrame | None:
    """Replace the raw table at ``target_path`` from the landed files at ``landed_path``.

    ``runs="latest"`` keeps the newest run per event month (or the newest snapshot);
    ``runs="all"`` keeps every landed row.  With no landed file the existing table is left
    untouched and ``None`` is returned.
    """
    schema = RAW_SCHEMAS[table]
    if not has_files(spark, landed_path, schema):
        return None
    landed = spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(landed_path)
    out = load_latest(landed, table) if runs == "latest" else landed
    return write_table(out, target_path)
