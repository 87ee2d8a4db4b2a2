"""Where riders go: flows between stations estimated from entries, and the stations that take over during a closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import safe_ratio
from farebox.plans.network import complex_positions, nearest_by_grid, pair_distances
from farebox.plans.stations import both_years, closures
from farebox.plans.warehouse import typed_subway
from farebox.sources.loading import latest_snapshot
from farebox.sources.tables import cut_lineage, read_raw, workspace, write_table

#: Stations that are compared with a closed one.
NEIGHBOURS = 3
#: Entries in these hours count as trips that begin (morning) and as trips that ended there (evening).
MORNING, EVENING = (7, 9), (17, 19)
#: Distance over which the readiness to travel falls to 1/e.
REACH_MI = 5.0
#: Largest relative change of a station's factor over one job's sweeps that counts as balanced, and the most balancing sweeps before giving up.
TOLERANCE, MOST_SWEEPS = 1e-5, 200
#: Sweeps planned as one Spark job.
SWEEPS_A_JOB = 5


def diverted(rides: DataFrame, closed: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Daily riders of each neighbour during a closure and over as many days before it.

    ``rides`` has one row per station_complex_id and transit_date, ``closed`` is the result of ``closures``,
    ``neighbours`` holds complex_id, nearest_id and distance_mi.  Days before the first date of ``rides`` are not
    counted; days without a row count as no riders; closed stations without neighbours give no row.
    """
    first_day = F.lit(rides.agg(F.min("transit_date")).first()[0]).cast("date")
    spans = (closed.join(neighbours.withColumnsRenamed({"complex_id": "station_complex_id", "nearest_id": "neighbour_id"}),
                         "station_complex_id")
             .select("station_complex_id", "closed_from", "closed_to", "neighbour_id", "distance_mi", "days",
                     F.least("days", F.datediff("closed_from", first_day)).cast("int").alias("_days_before")))
    daily = rides.select(F.col("station_complex_id").alias("_id"), "transit_date", "ridership")
    near_in_time = F.col("transit_date").between(F.date_sub("closed_from", F.col("_days_before")), F.col("closed_to"))
    during = F.col("transit_date") >= F.col("closed_from")

    def per_day(condition: F.Column, days: str) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("ridership"))), F.lit(0)).cast("double") / F.col(days)

    return (spans.join(daily, (F.col("neighbour_id") == F.col("_id")) & near_in_time, "left")
            .groupBy(*spans.columns)
            .agg(per_day(during, "days").alias("during_daily"), per_day(~during, "_days_before").alias("before_daily"))
            .drop("days", "_days_before")
            .withColumn("change_ratio", safe_ratio("during_daily", "before_daily")))


def closure_diversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where riders went while a station was closed: its three nearest stations during and before each closure.

    The hourly rows of both years are summed to station-days once; all later steps read that table.
    """
    rides = cut_lineage(both_years(spark, tables_dir).groupBy("station_complex_id", "transit_date")
                        .agg(F.sum("ridership").alias("ridership")))
    positions = complex_positions(latest_snapshot(read_raw(spark, tables_dir, "raw_stations")))
    return diverted(rides, closures(rides), nearest_by_grid(positions, count=NEIGHBOURS))


def trip_weights(positions: DataFrame) -> DataFrame:
    """(origin_id, destination_id, weight) for every two complexes, less the farther apart they are.

    Hardly anyone rides back to where they started, so a complex counts as farthest from itself.
    """
    pairs = cut_lineage(pair_distances(positions).drop("distance_km"))
    farthest = pairs.agg(F.max("distance_mi")).first()[0] or 0.0
    there = pairs.toDF("origin_id", "destination_id", "distance_mi")
    back = pairs.toDF("destination_id", "origin_id", "distance_mi")
    same = positions.select(F.col("complex_id").alias("origin_id"), F.col("complex_id").alias("destination_id"),
                            F.lit(farthest).alias("distance_mi"))
    return (there.unionByName(back).unionByName(same)
            .select("origin_id", "destination_id", F.exp(-F.col("distance_mi") / REACH_MI).alias("weight")))


def balancing(pairs: DataFrame, factors: DataFrame, given: str, wanted: str, total: str) -> DataFrame:
    """The factor of every ``wanted`` station with which its flows add up to ``total``, from those of the ``given`` ones."""
    return (pairs.join(factors, given).groupBy(wanted)
            .agg(F.try_divide(F.max(total), F.sum(F.col("weight") * F.col("factor"))).alias("factor")))


def balanced_flows(weights: DataFrame, departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Flows in proportion to ``weights`` that add up to every origin's departures and destination's arrivals.

    ``departures`` (origin_id, departures) and ``arrivals`` (destination_id, arrivals) hold positive numbers;
    arrivals are scaled to the total of departures.  A flow is origin factor x destination factor x weight; the
    factors of either side are set from those of the other in turn, which tends to the only solution.  Sums over
    pairs combine before they shuffle, so a sweep moves one number for each station.  Raises ``ValueError`` when
    stations lie so far apart that no balance is reached.
    """
    sums = (departures.agg(F.sum("departures")).first()[0], arrivals.agg(F.sum("arrivals")).first()[0])
    if None in sums:
        return weights.select("origin_id", "destination_id", F.col("weight").alias("flow")).where("false")

    def stored(df: DataFrame) -> DataFrame:  # files, unlike checkpoints, tell Spark the size to plan joins by
        return write_table(df, workspace(df.sparkSession, "station_flows"))

    pairs = stored(weights.join(departures, "origin_id").join(arrivals, "destination_id")
                   .select("origin_id", "destination_id", "weight", F.col("departures").cast("double"),
                           (F.col("arrivals") * F.lit(float(sums[0]) / float(sums[1]))).alias("arrivals")))
    leaving = departures.select("origin_id", F.lit(1.0).alias("factor"))
    for _ in range(0, MOST_SWEEPS, SWEEPS_A_JOB):
        before = leaving.withColumnRenamed("factor", "_before")
        for _ in range(SWEEPS_A_JOB):
            coming = balancing(pairs, leaving, "origin_id", "destination_id", "arrivals")
            leaving = balancing(pairs, coming, "destination_id", "origin_id", "departures")
        leaving = stored(leaving)
        steady = F.abs(F.try_divide("factor", "_before") - 1) <= TOLERANCE
        if leaving.join(before, "origin_id").where(~F.coalesce(steady, F.lit(False))).isEmpty():
            coming = balancing(pairs, leaving, "origin_id", "destination_id", "arrivals")
            return (pairs.join(leaving.withColumnRenamed("factor", "_leaving"), "origin_id").join(coming, "destination_id")
                    .select("origin_id", "destination_id", (F.col("weight") * F.col("_leaving") * F.col("factor")).alias("flow")))
    raise ValueError("flows do not balance: some stations lie too far from all others")


def estimate_station_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders between every two stations, from entries alone: morning entries depart, evening entries had arrived."""
    positions = cut_lineage(complex_positions(latest_snapshot(read_raw(spark, tables_dir, "raw_stations"))))

    def entries(hours: tuple[int, int]) -> F.Column:
        return F.sum(F.when(F.col("transit_hour").between(*hours), F.col("ridership")))

    riders = cut_lineage(typed_subway(spark, tables_dir, latest=True)
                         .groupBy(F.col("station_complex_id").alias("complex_id"))
                         .agg(entries(MORNING).alias("departures"), entries(EVENING).alias("arrivals"))
                         .join(positions.select("complex_id"), "complex_id"))
    return balanced_flows(trip_weights(positions),
                          riders.where("departures > 0").select(F.col("complex_id").alias("origin_id"), "departures"),
                          riders.where("arrivals > 0").select(F.col("complex_id").alias("destination_id"), "arrivals"))
