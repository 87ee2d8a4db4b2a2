"""Data-quality checks of the transit feeds, and the report that runs them all.

Each ``check_*`` job returns its violations (empty means pass).  ``quality_report`` evaluates every
check as a lazy one-row aggregate in one union; when that fails, it runs the checks one by one, so
a check that cannot read its data gets the status ``error`` and never hides another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import rounded_count, wallclock
from farebox.operators import quality as Q
from farebox.plans.warehouse import latest_raw, raw, typed_bridges, typed_subway
from farebox.sources.tables import read_table, workspace, write_table

#: Moment the recency check measures the feed against (wall-clock, no zone).
RECENCY_AS_OF = "2025-01-06 00:00:00"
#: Spellings of the payment method the feed must not send.
FORBIDDEN_PAYMENT_METHODS = ["OMNY", "METROCARD", "MetroCard", "Omny", ""]
#: Borough codes of the station list.
BOROUGH_CODES = ["M", "Bk", "Q", "Bx", "SI"]
#: Rows per landed page, the step between consecutive page offsets.
PAGE_SIZE = 50_000
#: The two landing runs compared month for month, and the month they share.
FIRST_RUN, SECOND_RUN, SHARED_MONTH = "2025-01-02", "2025-01-06", "2024-12"


def check_ridership_range(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    return Q.accepted_range(typed_subway(spark, tables_dir, where=where), "ridership", min_value=0)


def check_bridge_total_covers_classes(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    return Q.expression_is_true(
        typed_bridges(spark, tables_dir, where=where),
        "total_traffic >= passenger_vehicles + class_2_vehicles + class_3_vehicles")


def check_station_routes_not_blank(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    return Q.not_empty_string(raw(spark, tables_dir, "raw_stations", where), "daytime_routes")


def check_payment_method_values(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    return Q.not_accepted_values(raw(spark, tables_dir, "raw_subway_hourly", where), "payment_method",
                                 FORBIDDEN_PAYMENT_METHODS)


def check_station_has_ridership(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    return Q.at_least_one(typed_subway(spark, tables_dir, where=where), "ridership", by=["station_complex_id"])


def check_ridership_not_constant(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    return Q.not_constant(typed_subway(spark, tables_dir, where=where), "ridership", by=["station_complex_id"])


def check_coordinate_coverage(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    return Q.not_null_proportion(typed_subway(spark, tables_dir, where=where), "latitude", at_least=0.995,
                                 at_most=1.0, by=["borough"])


def check_hourly_grain_unique(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    return Q.unique_combination_of_columns(
        typed_subway(spark, tables_dir, latest=True, where=where),
        ["transit_ts", "station_complex_id", "fare_class_category", "payment_method"])


def check_feed_recency(spark: SparkSession, tables_dir: str, as_of: str = RECENCY_AS_OF, where: str = "true") -> DataFrame:
    return Q.recency(typed_subway(spark, tables_dir, where=where), "transit_ts", "day", 7, as_of,
                     by=["station_complex_id"])


def check_staged_vs_raw_rowcount(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    return Q.equal_rowcount(raw(spark, tables_dir, "raw_subway_hourly", where),
                            typed_subway(spark, tables_dir, where=where), by=["station_complex_id"])


def check_mart_fewer_rows(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    """Rows per day of the hourly station mart against those of the typed feed, without building the mart.

    The mart has a row for each hour of a station name and each listed row of its id, or one if the id
    is not listed.
    """
    hours = (typed_subway(spark, tables_dir, where=where)
             .groupBy("transit_date", "station_complex_id", "station_complex_name", "transit_hour")
             .agg(F.count(F.lit(1)).alias("typed")))
    stations = hours.groupBy("transit_date", "station_complex_id").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("typed").alias("typed"))
    listed = (raw(spark, tables_dir, "raw_stations").groupBy(F.col("complex_id").alias("station_complex_id"))
              .agg(F.count(F.lit(1)).alias("listed")))
    days = stations.join(listed, "station_complex_id", "left").groupBy("transit_date").agg(
        F.sum(F.col("hours") * F.coalesce("listed", F.lit(1))).alias("count_our_model"),
        F.sum("typed").alias("count_comparison_model"))
    return days.select(F.col("transit_date").alias("transit_date_a"), F.col("transit_date").alias("transit_date_b"),
                       "count_our_model", "count_comparison_model",
                       Q.surplus_rows(F.col("count_our_model"), F.col("count_comparison_model")).alias("row_count_delta"))


def check_station_relationships(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    child = raw(spark, tables_dir, "raw_subway_hourly", where).where(F.col("transit_mode") == "subway")
    parent = latest_raw(spark, tables_dir, "raw_stations")
    return Q.relationships_where(child, "station_complex_id", parent, "complex_id")


def _december(spark: SparkSession, tables_dir: str, run_date: str, where: str) -> DataFrame:
    r = raw(spark, tables_dir, "raw_subway_hourly", where)
    return r.where((F.col("run_date") == run_date) & F.col("transit_timestamp").startswith(SHARED_MONTH))


RUN_COMPARE_COLUMNS = ["transit_timestamp", "station_complex_id", "station_complex",
                       "fare_class_category", "payment_method", "ridership", "transfers"]


def check_runs_equal_december(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    return Q.equality(_december(spark, tables_dir, FIRST_RUN, where), _december(spark, tables_dir, SECOND_RUN, where),
                      compare_columns=RUN_COMPARE_COLUMNS)


def check_station_cardinality(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    return Q.cardinality_equality(raw(spark, tables_dir, "raw_subway_hourly", where), "station_complex_id",
                                  typed_subway(spark, tables_dir, where=where), "station_complex_id")


def check_hourly_sequence_gaps(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    """Hour gaps and repeats per station."""
    return Q.sequential_gaps(typed_subway(spark, tables_dir, where=where), "transit_ts", datepart="hour", by=["station_complex_id"])


def check_page_offsets_sequential(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    log = read_table(spark, tables_dir, "extract_log").where(where)
    return Q.sequential_values(log, "page_offset", interval=PAGE_SIZE,
                               by=["run_id", "dataset", "month_start"],
                               output=["run_id", "dataset", "month_start", "page_offset",
                                       "previous_page_offset"])


def check_extract_intervals_exclusive(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    log = read_table(spark, tables_dir, "extract_log").where(where).select(
        "run_id", F.col("started_at").cast("timestamp_ntz").alias("started_at"),
        F.col("finished_at").cast("timestamp_ntz").alias("finished_at"))
    return Q.mutually_exclusive_ranges(log, "started_at", "finished_at", partition_by=["run_id"],
                                       gaps="allowed", zero_length_range_allowed=False)


def check_station_constraints(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    st = latest_raw(spark, tables_dir, "raw_stations", where)
    return (Q.column_constraints(st, "complex_id", not_null=True, unique=True)
            .unionByName(Q.column_constraints(st, "borough", accepted_values=BOROUGH_CODES)))


# Every check of the feeds, with the aggregate that turns its violations into a failure count
# (None: the number of violation rows).
CHECKS = {
    "check_ridership_range": (check_ridership_range, None),
    "check_bridge_total_covers_classes": (check_bridge_total_covers_classes, None),
    "check_station_routes_not_blank": (check_station_routes_not_blank, None),
    "check_payment_method_values": (check_payment_method_values, None),
    "check_station_has_ridership": (check_station_has_ridership, None),
    "check_ridership_not_constant": (check_ridership_not_constant, None),
    "check_coordinate_coverage": (check_coordinate_coverage, None),
    "check_hourly_grain_unique": (check_hourly_grain_unique, None),
    "check_feed_recency": (check_feed_recency, None),
    "check_staged_vs_raw_rowcount": (check_staged_vs_raw_rowcount,
                                     lambda: F.sum(F.coalesce(F.col("diff_count"), F.lit(0)))),
    "check_mart_fewer_rows": (check_mart_fewer_rows,
                              lambda: F.sum(F.coalesce(F.col("row_count_delta"), F.lit(0)))),
    "check_station_relationships": (check_station_relationships, None),
    "check_runs_equal_december": (check_runs_equal_december, Q.equality_failures),
    "check_station_cardinality": (check_station_cardinality, None),
    "check_hourly_sequence_gaps": (check_hourly_sequence_gaps, None),
    "check_page_offsets_sequential": (check_page_offsets_sequential, None),
    "check_extract_intervals_exclusive": (check_extract_intervals_exclusive, None),
    "check_station_constraints": (check_station_constraints, None),
}


# Tables whose rows a filter chooses for the checks that don't look at the subway feed.
OTHER_TABLES = {
    "check_bridge_total_covers_classes": "raw_bridges_tunnels",
    "check_station_routes_not_blank": "raw_stations",
    "check_station_constraints": "raw_stations",
    "check_page_offsets_sequential": "extract_log",
    "check_extract_intervals_exclusive": "extract_log",
}


def checked_table(name: str) -> str:
    """The table that a check judges; a filter applies to its rows before anything else."""
    return OTHER_TABLES.get(name, "raw_subway_hourly")


# Checks answered together by one per-station aggregate over the raw subway rows.
STATION_PROFILE_CHECKS = ("check_station_has_ridership", "check_ridership_not_constant", "check_feed_recency",
                          "check_staged_vs_raw_rowcount", "check_station_cardinality")


def station_profile_failures(spark: SparkSession, tables_dir: str, as_of: str = RECENCY_AS_OF,
                             where: str = "true") -> DataFrame:
    """Failure counts of the five station-grouped checks from a single scan of the subway feed.

    One partial aggregation per station yields raw and typed row counts, the non-NULL and distinct
    ridership counts and the latest stamp; each check's failure count follows from those per-station
    figures exactly as from its own violations.
    """
    raw_rows = raw(spark, tables_dir, "raw_subway_hourly", where)
    ts = F.col("transit_timestamp")
    stamp = F.when(ts.isNotNull(), wallclock(ts))
    rides = F.when(ts.isNotNull(), rounded_count("ridership"))
    per_station = raw_rows.groupBy("station_complex_id").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count(stamp).alias("n_typed"), F.count(rides).alias("n_rides"),
        F.count_distinct(rides).alias("n_values"), F.max(stamp).alias("latest"))
    threshold = F.timestamp_add("DAY", F.lit(-7), F.lit(as_of).cast("timestamp_ntz"))
    typed_group = F.col("n_typed") > 0
    sid = F.col("station_complex_id")
    diff = F.abs(F.col("n_raw") - F.col("n_typed"))
    out = per_station.agg(
        F.count_if(typed_group & (F.col("n_rides") == 0)).alias("check_station_has_ridership"),
        F.count_if(typed_group & (F.col("n_values") == 1)).alias("check_ridership_not_constant"),
        F.count_if(typed_group & (F.col("latest") < threshold)).alias("check_feed_recency"),
        F.coalesce(F.sum(F.when(typed_group & sid.isNotNull(), diff)), F.lit(0)).alias("check_staged_vs_raw_rowcount"),
        F.coalesce(F.sum(F.when(~typed_group, 1).when(diff > 0, 2).otherwise(0)), F.lit(0))
        .alias("check_station_cardinality"))
    stack = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in STATION_PROFILE_CHECKS)
    return (out.selectExpr(f"stack({len(STATION_PROFILE_CHECKS)}, {stack}) as (check_name, failures)")
            .withColumn("status", F.when(F.col("failures") > 0, "fail").otherwise("pass")))


# Checks answered together by one per-borough aggregate over the raw subway rows.
BOROUGH_PROFILE_CHECKS = ("check_ridership_range", "check_coordinate_coverage", "check_payment_method_values")


def borough_profile_failures(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    """Failure counts of three row-level subway checks from a single scan of the subway feed.

    Per borough: typed rows, typed rows with a latitude, typed rows with negative ridership and the
    forbidden payment spellings seen (over every raw row); the checks' counts follow exactly.
    """
    raw_rows = raw(spark, tables_dir, "raw_subway_hourly", where)
    typed_row = F.col("transit_timestamp").isNotNull()
    pay = F.col("payment_method")
    forbidden = F.when(pay.isin(FORBIDDEN_PAYMENT_METHODS), pay)
    per_borough = raw_rows.groupBy("borough").agg(
        F.count_if(typed_row).alias("n_typed"),
        F.count_if(typed_row & F.col("latitude").isNotNull()).alias("n_lat"),
        F.count_if(typed_row & (rounded_count("ridership") < 0)).alias("n_negative"),
        F.collect_set(forbidden).alias("forbidden"))
    share = F.try_divide(F.col("n_lat").cast("double"), F.col("n_typed").cast("double"))
    out = per_borough.agg(
        F.coalesce(F.sum("n_negative"), F.lit(0)).alias("check_ridership_range"),
        F.count_if((F.col("n_typed") > 0) & ((share < 0.995) | (share > 1.0))).alias("check_coordinate_coverage"),
        F.size(F.array_distinct(F.flatten(F.collect_list("forbidden")))).alias("check_payment_method_values"))
    stack = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in BOROUGH_PROFILE_CHECKS)
    return (out.selectExpr(f"stack({len(BOROUGH_PROFILE_CHECKS)}, {stack}) as (check_name, failures)")
            .withColumn("status", F.when(F.col("failures") > 0, "fail").otherwise("pass")))


def quality_summary(spark: SparkSession, tables_dir: str, checks: dict | None = None,
                    fuse: bool = True, filters: dict[str, str] | None = None) -> DataFrame:
    """``(check_name, failures, status)`` for every check, as one lazy union of aggregates.

    ``filters`` names, by table, the rows that the checks of that table look at.  With ``fuse`` the
    station-grouped checks share one scan (``station_profile_failures``) and so do three row-level subway
    checks (``borough_profile_failures``).
    """
    chosen, filters = checks or CHECKS, filters or {}
    rows = []
    fused_station = fuse and all(n in chosen for n in STATION_PROFILE_CHECKS)
    fused_borough = fuse and all(n in chosen for n in BOROUGH_PROFILE_CHECKS)
    skip = (set(STATION_PROFILE_CHECKS) if fused_station else set()) | \
        (set(BOROUGH_PROFILE_CHECKS) if fused_borough else set())
    for name, (job, failures) in chosen.items():
        if name in skip:
            continue
        fail: Column | None = failures() if failures else None
        rows.append(Q.check_summary(name, job(spark, tables_dir, where=filters.get(checked_table(name), "true")), fail))
    subway = filters.get("raw_subway_hourly", "true")
    if fused_station:
        rows.append(station_profile_failures(spark, tables_dir, where=subway))
    if fused_borough:
        rows.append(borough_profile_failures(spark, tables_dir, where=subway))
    return reduce(lambda a, b: a.unionByName(b), rows)


def outcomes(spark: SparkSession, tables_dir: str, checks: dict | None = None,
             filters: dict[str, str] | None = None) -> list[tuple]:
    """``(check_name, failures, status)`` of every check; one that cannot run has no count and status ``error``."""
    chosen = checks or CHECKS
    try:
        return [tuple(r) for r in quality_summary(spark, tables_dir, chosen, filters=filters).collect()]
    except PySparkException:
        if len(chosen) == 1:
            return [(next(iter(chosen)), None, "error")]
        return [outcome for name, check in chosen.items()
                for outcome in outcomes(spark, tables_dir, {name: check}, filters)]


def quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   checks: dict | None = None) -> DataFrame:
    """Run every check and write the report table, replaced in full."""
    path = f"{out_dir.rstrip('/')}/quality_report" if out_dir else workspace(spark, "quality_report")
    rows = outcomes(spark, tables_dir, checks)
    return write_table(spark.createDataFrame(rows, "check_name string, failures long, status string").coalesce(1), path)


#: The part of each table that ``quality_report_slice`` judges.
SLICE = {"raw_subway_hourly": "borough = 'Manhattan'", "raw_stations": "borough = 'M'",
         "raw_bridges_tunnels": "holiday = '0'", "extract_log": "dataset = 'subway_hourly'"}


def quality_report_slice(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         filters: dict[str, str] | None = None) -> DataFrame:
    """Run every check over a slice of each table and write the report, replaced in full.

    ``rows_checked`` is the size of the slice, so that a pass over nothing shows.
    """
    filters = SLICE if filters is None else filters
    path = f"{out_dir.rstrip('/')}/quality_report_slice" if out_dir else workspace(spark, "quality_report_slice")
    sizes = {t: read_table(spark, tables_dir, t).where(filters.get(t, "true")).count() for t in {*map(checked_table, CHECKS)}}
    rows = [(name, sizes[checked_table(name)], failures, status)
            for name, failures, status in outcomes(spark, tables_dir, filters=filters)]
    schema = "check_name string, rows_checked long, failures long, status string"
    return write_table(spark.createDataFrame(rows, schema).coalesce(1), path)


#: Rules of the gate: the check, the rows it looks at, and the failures above which it warns and fails.
GATE_RULES = (
    ("check_ridership_range", "transit_mode = 'subway'", 0, 1000),
    ("check_payment_method_values", "true", 0, 5),
    ("check_bridge_total_covers_classes", "holiday = '0'", 20, 100),
    ("check_station_routes_not_blank", "cbd = 'true'", 0, 100),
    ("check_hourly_grain_unique", "true", 0, 0),
)


def quality_gate(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules=GATE_RULES) -> DataFrame:
    """Run chosen checks over filtered rows and report pass, warn or error by each rule's own limits."""
    path = f"{out_dir.rstrip('/')}/quality_gate" if out_dir else workspace(spark, "quality_gate")
    report = []
    for name, where, warn_above, error_above in rules:
        found = outcomes(spark, tables_dir, {name: CHECKS[name]}, {checked_table(name): where})[0][1]
        status = ("error" if found is None or found > error_above else "warn" if found > warn_above else "pass")
        report.append((name, found, status))
    return write_table(spark.createDataFrame(report, "check_name string, failures long, status string").coalesce(1), path)
