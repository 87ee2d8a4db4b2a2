"""History across landing runs and station snapshots, keyed merges and incremental refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import rounded_count
from farebox.operators.merge import read_partitioned, replace_partitions, upsert_by_key
from farebox.operators.transforms import deduplicate
from farebox.plans import marts, staging
from farebox.sources.loading import load_latest, with_event_month
from farebox.sources.tables import (
    broadcast_small_by_key, cut_lineage, has_files, read_raw, workspace, write_table,
)

HOURLY_KEY = ["transit_timestamp", "station_complex_id", "fare_class_category", "payment_method"]
TYPED_HOURLY_KEY = ["transit_ts", "station_complex_id", "fare_class_category", "payment_method"]
# Station attributes followed across snapshots, in reporting order.
STATION_ATTRIBUTES = ["display_name", "borough", "daytime_routes", "latitude", "longitude", "ada"]


# ---------------------------------------------------------------- runs compared

def compare_runs(raw: DataFrame) -> DataFrame:
    """Hour keys the newest run of a month added, removed or changed against the run before it."""
    rows = with_event_month(raw.where(F.col("transit_timestamp").isNotNull()), "raw_subway_hourly")
    runs = rows.select("event_month", "run_date").distinct()
    order = Window.partitionBy("event_month").orderBy(F.col("run_date").desc())
    ranked = runs.withColumn("_rank", F.row_number().over(order)).where("_rank <= 2")
    pairs = (ranked.groupBy("event_month")
             .agg(F.max(F.when(F.col("_rank") == 1, F.col("run_date"))).alias("new_run"),
                  F.max(F.when(F.col("_rank") == 2, F.col("run_date"))).alias("old_run"))
             .where(F.col("old_run").isNotNull()))
    pairs = broadcast_small_by_key(pairs)  # one row per event month
    tagged = (rows.join(pairs, "event_month", "inner")
              .where((F.col("run_date") == F.col("new_run")) | (F.col("run_date") == F.col("old_run")))
              .withColumn("_is_new", F.col("run_date") == F.col("new_run")))
    r = rounded_count("ridership")
    per_key = (tagged.groupBy(*HOURLY_KEY, "old_run", "new_run")
               .agg(F.max(F.col("_is_new")).alias("_in_new"), F.max(~F.col("_is_new")).alias("_in_old"),
                    F.sum(F.when(F.col("_is_new"), r)).alias("new_ridership"),
                    F.sum(F.when(~F.col("_is_new"), r)).alias("old_ridership")))
    status = (F.when(F.col("_in_new") & ~F.col("_in_old"), "added")
              .when(~F.col("_in_new") & F.col("_in_old"), "removed").otherwise("changed"))
    out = per_key.withColumn("status", status)
    out = out.where((F.col("status") != "changed") | ~F.col("old_ridership").eqNullSafe(F.col("new_ridership")))
    return out.select(*HOURLY_KEY, "old_run", "new_run", "old_ridership", "new_ridership", "status")


def run_compare_runs_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_runs(read_raw(spark, tables_dir, "raw_subway_hourly"))


# ---------------------------------------------------------------- station snapshots

def snapshot_representatives(stations: DataFrame) -> DataFrame:
    """One row per (run_date, complex_id): the first by the other columns, nulls first."""
    others = [c for c in stations.columns if c not in ("complex_id", "run_date")]
    return deduplicate(stations, ["run_date", "complex_id"], [F.col(c).asc_nulls_first() for c in others])


def _snapshot_sequence(reps: DataFrame) -> DataFrame:
    """Snapshot run dates with their position and the next and previous run dates."""
    w = Window.orderBy("run_date")
    snaps = reps.select("run_date").distinct()
    return broadcast_small_by_key(snaps.select(  # one row per snapshot
        "run_date", F.row_number().over(w).alias("_k"),
        F.lead("run_date").over(w).alias("_next_run"), F.lag("run_date").over(w).alias("_prev_run")))


def snapshot_changes(stations: DataFrame) -> DataFrame:
    """Complexes added, removed or changed between each snapshot and the one before it."""
    reps = snapshot_representatives(stations).select("run_date", "complex_id", *STATION_ATTRIBUTES)
    seq = _snapshot_sequence(reps)
    reps = reps.join(seq, "run_date")
    newer = reps.where(F.col("_prev_run").isNotNull()).select(
        F.col("run_date").alias("n_run"), F.col("_prev_run").alias("n_prev"),
        F.col("complex_id").alias("n_id"), *[F.col(a).alias(f"n_{a}") for a in STATION_ATTRIBUTES])
    older = reps.where(F.col("_next_run").isNotNull()).select(
        F.col("_next_run").alias("o_next"), F.col("run_date").alias("o_run"),
        F.col("complex_id").alias("o_id"), *[F.col(a).alias(f"o_{a}") for a in STATION_ATTRIBUTES])
    j = newer.join(older, (F.col("n_run") == F.col("o_next")) & (F.col("n_id") == F.col("o_id")), "full")
    changed = F.filter(F.array(*[F.when(~F.col(f"n_{a}").eqNullSafe(F.col(f"o_{a}")), F.lit(a))
                                 for a in STATION_ATTRIBUTES]), lambda x: x.isNotNull())
    change = (F.when(F.col("o_id").isNull(), "added").when(F.col("n_id").isNull(), "removed")
              .otherwise("changed"))
    out = j.select(F.coalesce("n_run", "o_next").alias("run_date"),
                   F.coalesce("n_prev", "o_run").alias("previous_run_date"),
                   F.coalesce("n_id", "o_id").alias("complex_id"), change.alias("change"),
                   F.when(change == "changed", changed).otherwise(F.array().cast("array<string>"))
                   .alias("changed_columns"))
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def run_station_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_changes(read_raw(spark, tables_dir, "raw_stations"))


def station_history(stations: DataFrame) -> DataFrame:
    """Validity-dated versions of every complex's attributes across all snapshots."""
    reps = snapshot_representatives(stations).select("run_date", "complex_id", *STATION_ATTRIBUTES)
    seq = _snapshot_sequence(reps)
    reps = reps.join(seq.select("run_date", "_k"), "run_date")
    w = Window.partitionBy("complex_id").orderBy("_k")
    attrs = F.struct(*STATION_ATTRIBUTES)
    same = F.lag(attrs).over(w).eqNullSafe(attrs) & (F.lag("_k").over(w) == F.col("_k") - 1)
    starts = reps.withColumn("_start", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    versioned = starts.withColumn("_version", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grouped = (versioned.groupBy("complex_id", "_version")
               .agg(F.min("run_date").alias("valid_from"), F.max("_k").alias("_last_k"),
                    *[F.first(a).alias(a) for a in STATION_ATTRIBUTES]))
    nxt = seq.select((F.col("_k") - 1).alias("_last_k"), F.col("run_date").alias("valid_to"))
    out = grouped.join(nxt, "_last_k", "left")
    return out.select("complex_id", *STATION_ATTRIBUTES, "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def merge_station_snapshot(history: DataFrame, snapshot: DataFrame, run_date: str) -> DataFrame:
    """Merge one new snapshot into a history table: close changed or vanished versions, open new ones.

    ``snapshot`` holds the raw rows of snapshot ``run_date``; it must be newer than every snapshot
    already merged.
    """
    reps = (snapshot_representatives(snapshot).select("complex_id", *STATION_ATTRIBUTES)
            .withColumn("_new", F.lit(True)))
    current = history.where("is_current")
    closed = history.where(~F.col("is_current"))
    j = current.alias("c").join(reps.alias("s"), F.col("c.complex_id") == F.col("s.complex_id"), "full")
    same = F.lit(True)
    for a in STATION_ATTRIBUTES:
        same = same & F.col(f"c.{a}").eqNullSafe(F.col(f"s.{a}"))
    kept = j.where(F.col("c.complex_id").isNotNull() & F.col("s.complex_id").isNotNull() & same).select("c.*")
    ended = (j.where(F.col("c.complex_id").isNotNull() & (F.col("s.complex_id").isNull() | ~same))
             .select(*[F.col(f"c.{x}") for x in ("complex_id", *STATION_ATTRIBUTES, "valid_from")],
                     F.lit(run_date).alias("valid_to"), F.lit(False).alias("is_current")))
    opened = (j.where(F.col("s.complex_id").isNotNull() & (F.col("c.complex_id").isNull() | ~same))
              .select(*[F.col(f"s.{x}") for x in ("complex_id", *STATION_ATTRIBUTES)],
                      F.lit(run_date).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
                      F.lit(True).alias("is_current")))
    return closed.unionByName(kept).unionByName(ended).unionByName(opened)


def run_station_history_scd2(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every snapshot newer than the stored history into it and return the history.

    Each merge writes a new version and then records it, so a stopped job goes on from the last whole one.
    """
    stations = read_raw(spark, tables_dir, "raw_stations")
    path = f"{out_dir.rstrip('/')}/station_history" if out_dir else workspace(spark, "station_history")
    schema = station_history(stations.limit(0)).schema
    merged = f"{path}/merged"
    last = (spark.read.schema("run_date string").parquet(merged).agg(F.max("run_date")).first()[0]
            if has_files(spark, merged) else None)
    history = (spark.read.schema(schema).parquet(f"{path}/as_of_{last}") if last is not None
               else spark.createDataFrame([], schema))
    newer = stations if last is None else stations.where(F.col("run_date") > last)
    for run in [r[0] for r in newer.select("run_date").distinct().orderBy("run_date").collect()]:
        merge = merge_station_snapshot(history, stations.where(F.col("run_date") == run), run)
        history = write_table(merge, f"{path}/as_of_{run}")
        spark.createDataFrame([(run,)], "run_date string").write.mode("append").parquet(merged)
    return history


# ---------------------------------------------------------------- keyed hourly merge

def hourly_key_sums(typed: DataFrame) -> DataFrame:
    """Per (run_date, hour key): sums of rounded ridership and transfers, with the event month."""
    return (typed.groupBy("run_date", *TYPED_HOURLY_KEY)
            .agg(F.sum("ridership").alias("ridership"), F.sum("transfers").alias("transfers"))
            .withColumn("event_month", F.trunc(F.to_date("transit_ts"), "month"))
            .select(*TYPED_HOURLY_KEY, "ridership", "transfers", "run_date", "event_month"))


def new_runs(spark: SparkSession, raw: DataFrame, record: str) -> list[tuple[str, int]]:
    """Landing runs with their row counts that the table ``record`` lacks; a run that has grown since counts as new."""
    known = ({tuple(r) for r in spark.read.schema("run_date string, rows long").parquet(record).collect()}
             if has_files(spark, record) else set())
    runs = raw.where(F.col("run_date").isNotNull()).groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))
    return sorted({tuple(r) for r in runs.collect()} - known)


def merge_new_runs(spark: SparkSession, raw_subway: DataFrame, path: str) -> DataFrame:
    """Bring the keyed hourly table at ``path`` up to date; the newest run with a key sets its figures.

    All new runs are read together and merged once.  They are recorded after that, so a stopped merge is
    done again, and a finished run is not read again.
    """
    record = f"{path}_runs"
    runs = new_runs(spark, raw_subway, record)
    new = raw_subway.where(F.col("run_date").isin([run for run, _ in runs]))
    sums = hourly_key_sums(staging.stg_subway_hourly(new, keep=("run_date",)))
    if runs:
        upsert_by_key(spark, path, sums, TYPED_HOURLY_KEY, "event_month", "run_date")
        spark.createDataFrame(runs, "run_date string, rows long").write.mode("append").parquet(record)
    table = (read_partitioned(spark, path, sums.schema) if has_files(spark, path, sums.schema)
             else spark.createDataFrame([], sums.schema))
    return table.drop("event_month")


def run_merge_subway_hourly_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each hour, station, fare class and payment method with the figures of its newest landing run."""
    path = f"{out_dir.rstrip('/')}/subway_hourly_latest" if out_dir else workspace(spark, "subway_hourly_latest")
    return merge_new_runs(spark, read_raw(spark, tables_dir, "raw_subway_hourly"), path)


# ---------------------------------------------------------------- incremental mart

def incremental_refresh(spark: SparkSession, raw_subway: DataFrame, raw_stations: DataFrame,
                        root: str) -> DataFrame:
    """Keep the hourly station mart current, recomputing only the event months that new runs touched.

    Months whose newest run is new are aggregated from that run's rows, all in one pass, and replace their
    partitions of the hour-aggregate table whole; a late older run therefore changes nothing.  The mart
    partitions of those months are then joined with the newest station snapshot.  When the snapshot itself
    changes, every month is joined again from the stored aggregates (never from the raw rows).  Runs are
    recorded last, so a restart does a stopped refresh again and never applies a month twice.
    """
    peak_path, mart_path, record = f"{root}/peak_hours", f"{root}/mart", f"{root}/runs_done"
    runs = new_runs(spark, raw_subway, record)
    last_snapshot = (spark.read.schema("snapshot string").parquet(record).agg(F.max("snapshot")).first()[0]
                     if has_files(spark, record) else None)
    snapshot = raw_stations.agg(F.max("run_date")).first()[0]
    stations = staging.stg_stations(raw_stations.where(F.col("run_date") == snapshot))
    newest = load_latest(raw_subway, "raw_subway_hourly").where(F.col("run_date").isin([run for run, _ in runs]))
    peak = (marts.int_subway_peak_hours(staging.stg_subway_hourly(newest))
            .withColumn("event_month", F.trunc("transit_date", "month")))
    months = []
    if runs:
        peak = cut_lineage(peak)
        months = [r[0] for r in peak.select("event_month").distinct().collect()]
        replace_partitions(peak, peak_path, "event_month")
    stored = (read_partitioned(spark, peak_path, peak.schema) if has_files(spark, peak_path, peak.schema)
              else spark.createDataFrame([], peak.schema))
    if snapshot == last_snapshot:
        stored = stored.where(F.col("event_month").isin(months))
    fact = (marts.fct_hourly_station_ridership(stored, stations)
            .withColumn("event_month", F.trunc("transit_date", "month")))
    if runs or snapshot != last_snapshot:
        replace_partitions(fact, mart_path, "event_month")
        done = [(*run, snapshot) for run in runs or [(None, None)]]
        spark.createDataFrame(done, "run_date string, rows long, snapshot string").write.mode("append").parquet(record)
    mart = (read_partitioned(spark, mart_path, fact.schema) if has_files(spark, mart_path, fact.schema)
            else spark.createDataFrame([], fact.schema))
    return mart.drop("event_month")


def run_incremental_refresh_hourly_mart(spark: SparkSession, tables_dir: str,
                                        out_dir: str | None = None) -> DataFrame:
    root = out_dir.rstrip("/") if out_dir else workspace(spark, "incremental_mart")
    return incremental_refresh(spark, read_raw(spark, tables_dir, "raw_subway_hourly"),
                               read_raw(spark, tables_dir, "raw_stations"), root)
