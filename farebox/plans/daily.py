"""The scheduled daily job: land, load, rebuild, check -- resuming after a stop.

Steps run in order and each writes its outputs under one run folder.  A step that finishes records
itself in ``steps_done`` under its day; a rerun for the same day skips finished steps, so a stop in
the middle costs only the unfinished steps, and the next day runs them all again.  Pages of all feeds are
landed by month; a month replaces the feed's landed rows of the same run only when all its pages arrived
readable.  The models are built from the newest runs of the loaded tables, and the checks read those tables.  Every step replaces its own outputs whole, so rerunning a
step that stopped halfway never doubles anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import checks, warehouse
from farebox.schemas import DATASET_TABLE, RAW_SCHEMAS
from farebox.sources import landing, versions
from farebox.sources.loading import load_latest, with_event_month
from farebox.sources.tables import (
    broadcast_small_by_key, has_files, read_raw, read_table, table_path, workspace, write_table,
)

STEPS = ("extraction_state", "land_pages", "load_raw_tables", "refresh_models", "quality_checks")
_DONE_SCHEMA = "step string, rows bigint"


def _done(spark: SparkSession, path: str) -> dict[str, int]:
    if not has_files(spark, path):
        return {}
    return {r["step"]: r["rows"] for r in spark.read.schema(_DONE_SCHEMA).parquet(path).collect()}


def _mark(spark: SparkSession, path: str, step: str, rows: int) -> None:
    spark.createDataFrame([(step, rows)], _DONE_SCHEMA).write.mode("append").parquet(path)


def land_feeds(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Land the finished months of every feed; returns the months landed anew."""
    months = [(dataset, p.run_date, p.event_month) for dataset in DATASET_TABLE for p in
              landing.replace_finished_months(spark, pages, dataset, f"{root}/landing/{dataset}", f"{root}/quarantine/{dataset}")]
    return spark.createDataFrame(months, "dataset string, run_date string, event_month date")


def landed_rows(spark: SparkSession, tables_dir: str, root: str, table: str) -> DataFrame:
    """All landed rows of a feed; months fetched whole by this job replace the same run's rows of them."""
    schema = RAW_SCHEMAS[table]
    rows = (read_raw(spark, tables_dir, table) if has_files(spark, table_path(tables_dir, table), schema)
            else spark.createDataFrame([], schema))
    dataset = next(d for d, t in DATASET_TABLE.items() if t == table)
    fetched = versions.parts_in_force(spark, f"{root}/landing/{dataset}")
    if not fetched:
        return rows
    months = broadcast_small_by_key(  # one row per month
        spark.createDataFrame([(p.run_date, p.event_month) for p in fetched], "_run string, _month date"))
    replaced = (F.col("run_date") == F.col("_run")) & F.col("event_month").eqNullSafe(F.col("_month"))
    earlier = with_event_month(rows, table).join(months, replaced, "left_anti").drop("event_month")
    pages = landing.read_landing(spark, f"{root}/landing/{dataset}", dataset)
    return earlier.unionByName(pages.drop("page_id", "event_month"), allowMissingColumns=True)


def load_tables(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Replace the loaded tables; a feed with nothing landed keeps the table it has. Returns rows per table."""
    counts = []
    for table in warehouse.RAW_TABLES:
        path = table_path(f"{root}/raw", table)
        rows = landed_rows(spark, tables_dir, root, table)
        if not has_files(spark, path, rows.schema) or not rows.isEmpty():
            write_table(rows, path)
        counts.append((table, read_raw(spark, f"{root}/raw", table).count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def daily_refresh(spark: SparkSession, tables_dir: str, root: str, as_of=warehouse.FEED_AS_OF,
                  stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the daily job over a tables folder; returns ``(step, status, rows)``.

    ``stop_after`` ends the run after the named step, as an interrupted run would.
    """
    steps_done = f"{root}/steps_done/{as_of}"
    done = _done(spark, steps_done)
    ran: dict[str, str] = {}
    for step in STEPS:
        if step in done:
            ran[step] = "skipped"
            continue
        if step == "extraction_state":
            log = write_table(read_table(spark, tables_dir, "extract_log"), table_path(f"{root}/raw", "extract_log"))
            out = write_table(landing.month_states(log), f"{root}/extraction_state")
        elif step == "land_pages":
            out = land_feeds(spark, read_table(spark, tables_dir, "api_pages"), root)
        elif step == "load_raw_tables":
            out = load_tables(spark, tables_dir, root)
        elif step == "refresh_models":
            raws = {t: load_latest(read_raw(spark, f"{root}/raw", t), t) for t in warehouse.RAW_TABLES}
            models = warehouse.refresh_models(spark, raws, f"{root}/marts", as_of)
            out = write_table(warehouse.model_row_counts(models), f"{root}/model_row_counts")
        else:
            out = checks.quality_report(spark, f"{root}/raw", root)
        rows = out.count()
        _mark(spark, steps_done, step, rows)
        done[step] = rows
        ran[step] = "done"
        if stop_after == step:
            break
    report = [(s, ran.get(s, "pending"), done.get(s)) for s in STEPS]
    return spark.createDataFrame(report, "step string, status string, rows bigint")


def run_daily_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir.rstrip("/") if out_dir else workspace(spark, "daily_refresh")
    return daily_refresh(spark, tables_dir, root)
