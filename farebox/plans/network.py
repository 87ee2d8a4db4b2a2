"""The station network of the newest snapshot: complexes linked by the lines they share.

The graph is kept bipartite -- (complex, line) edges -- so a busy line never expands into all pairs
of its stations.  Connected components use min-label propagation and hop counts a breadth-first
search, each iteration a pair of joins and aggregations over the edge table; the iterate is
checkpointed to the shared folder every round so lineage stays short and a lost executor only
recomputes the last round.  The loop count is the graph's diameter, not its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.transforms import haversine_distance, KM_PER_MILE
from farebox.sources.loading import latest_snapshot
from farebox.sources.tables import cut_lineage, read_raw


def line_edges(snapshot: DataFrame) -> DataFrame:
    """Distinct (complex_id, line) pairs: every line named in a complex's route lists."""
    lines = F.explode(F.split(F.coalesce(F.col("daytime_routes"), F.lit("")), " "))
    return (snapshot.select("complex_id", lines.alias("line")).where(F.col("line") != "")
            .distinct())


def connected_components(complexes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(complex_id, component)``: the smallest complex id reachable through shared lines."""
    labels = cut_lineage(complexes.select("complex_id", F.col("complex_id").alias("label")))
    while True:
        line_label = (edges.join(labels, "complex_id").groupBy("line")
                      .agg(F.min("label").alias("line_label")))
        offered = (edges.join(line_label, "line").groupBy("complex_id")
                   .agg(F.min("line_label").alias("offered")))
        new = (labels.join(offered, "complex_id", "left")
               .select("complex_id", F.least("label", F.coalesce("offered", "label")).alias("label"),
                       (F.col("offered") < F.col("label")).alias("_moved")))
        new = cut_lineage(new)
        moved = new.where(F.col("_moved")).limit(1).count()
        labels = new.drop("_moved")
        if moved == 0:
            break
    return labels.withColumnRenamed("label", "component")


def route_components(snapshot: DataFrame) -> DataFrame:
    complexes = snapshot.select("complex_id").distinct()
    comp = connected_components(complexes, line_edges(snapshot))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("complex_id", "component", "size")


def run_route_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_components(latest_snapshot(read_raw(spark, tables_dir, "raw_stations")))


def busiest_station(subway_raw: DataFrame) -> str | None:
    """The non-NULL station id with the most hourly rows (ties to the smallest id)."""
    top = (subway_raw.where(F.col("station_complex_id").isNotNull())
           .groupBy("station_complex_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("station_complex_id").asc()).first())
    return top["station_complex_id"] if top else None


def hops_from(complexes: DataFrame, edges: DataFrame, source: str | None) -> DataFrame:
    """``(complex_id, hops)``: fewest line links from ``source``; NULL when unreachable."""
    spark = complexes.sparkSession
    visited = cut_lineage(complexes.where(F.col("complex_id") == F.lit(source))
                          .select("complex_id", F.lit(0).cast("long").alias("hops")))
    frontier = visited
    used_lines = spark.createDataFrame([], "line string")
    depth = 0
    while source is not None and frontier.limit(1).count() > 0:
        lines = (edges.join(frontier.select("complex_id"), "complex_id").select("line").distinct()
                 .join(used_lines, "line", "left_anti"))
        used_lines = cut_lineage(used_lines.unionByName(lines))
        depth += 1
        frontier = cut_lineage(
            edges.join(lines, "line").select("complex_id").distinct()
            .join(visited.select("complex_id"), "complex_id", "left_anti")
            .withColumn("hops", F.lit(depth).cast("long")))
        visited = cut_lineage(visited.unionByName(frontier))
    return complexes.join(visited, "complex_id", "left").select("complex_id", "hops")


def run_station_hops_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshot = latest_snapshot(read_raw(spark, tables_dir, "raw_stations"))
    hub = busiest_station(read_raw(spark, tables_dir, "raw_subway_hourly"))
    return hops_from(snapshot.select("complex_id").distinct(), line_edges(snapshot), hub)


def complex_positions(snapshot: DataFrame) -> DataFrame:
    """One position per complex: its row with the smallest latitude, then longitude."""
    located = (snapshot.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("complex_id", F.col("latitude").cast("double").alias("lat"),
                       F.col("longitude").cast("double").alias("lon")))
    return (located.groupBy("complex_id").agg(F.min(F.struct("lat", "lon")).alias("_p"))
            .select("complex_id", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon")))


def pair_distances(positions: DataFrame) -> DataFrame:
    """Great-circle distance of every unordered pair of complexes (a before b by code point).

    The output is quadratic by definition, in the number of complexes of one snapshot.
    """
    a = positions.select(F.col("complex_id").alias("complex_id_a"), F.col("lat").alias("lat_a"),
                         F.col("lon").alias("lon_a"))
    b = positions.select(F.col("complex_id").alias("complex_id_b"), F.col("lat").alias("lat_b"),
                         F.col("lon").alias("lon_b"))
    pairs = a.join(b, F.col("complex_id_a") < F.col("complex_id_b"))
    mi = haversine_distance("lat_a", "lon_a", "lat_b", "lon_b", "mi")
    return (pairs.select("complex_id_a", "complex_id_b", mi.alias("distance_mi"))
            .withColumn("distance_km", F.col("distance_mi") * KM_PER_MILE))


def run_station_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_distances(complex_positions(latest_snapshot(read_raw(spark, tables_dir, "raw_stations"))))


def nearest(pairs: DataFrame) -> DataFrame:
    """Nearest other complex per complex (ties to the smallest id), from the pair distances."""
    both = (pairs.select(F.col("complex_id_a").alias("complex_id"), F.col("complex_id_b").alias("other"),
                         "distance_mi")
            .unionByName(pairs.select(F.col("complex_id_b").alias("complex_id"),
                                      F.col("complex_id_a").alias("other"), "distance_mi")))
    best = both.groupBy("complex_id").agg(F.min(F.struct("distance_mi", "other")).alias("_b"))
    return best.select("complex_id", F.col("_b.other").alias("nearest_id"),
                       F.col("_b.distance_mi").alias("distance_mi"))


#: Starting cell size of the nearest-neighbour grid, in degrees, and its growth per round.
GRID_CELL_DEGREES = 0.02
GRID_GROWTH = 4.0


def _cells(df: DataFrame, size: float) -> DataFrame:
    return (df.withColumn("ci", F.floor(F.col("lat") / size).cast("long"))
            .withColumn("cj", F.floor(F.col("lon") / size).cast("long")))


def _outside_bound_mi(size: float) -> F.Column:
    """Least great-circle distance from a point to any point outside its 3 x 3 block of cells.

    Latitude edges give the meridian distance; longitude edges give the distance to the meridian
    great circle at the edge, asin(cos(lat) sin(dlon)).  A block that would wrap around the
    antimeridian proves nothing (bound 0), so such points move on to a coarser grid.
    """
    lat, lon = F.col("lat"), F.col("lon")
    lo_lat, hi_lat = (F.col("ci") - 1) * size, (F.col("ci") + 2) * size
    lo_lon, hi_lon = (F.col("cj") - 1) * size, (F.col("cj") + 2) * size
    d_lat = F.radians(F.least(lat - lo_lat, hi_lat - lat))
    d_lon = F.radians(F.least(lon - lo_lon, hi_lon - lon, F.lit(90.0)))
    lon_bound = F.asin(F.cos(F.radians(lat)) * F.sin(d_lon))
    wraps = (lo_lon < -180) | (hi_lon > 180)
    bound = F.least(d_lat, F.when(wraps, F.lit(0.0)).otherwise(lon_bound))
    return bound * F.lit(3961.0)


def nearest_by_grid(positions: DataFrame, cell: float = GRID_CELL_DEGREES, growth: float = GRID_GROWTH,
                    count: int = 1) -> DataFrame:
    """Exact nearest ``count`` other complexes per complex (fewer if there are fewer) without forming all pairs.

    Each round joins every unresolved point with the points of its 3 x 3 block of grid cells (an
    equi-join on cell keys).  A point is resolved when its last wanted candidate is strictly closer than
    anything outside the block can be, so ties are complete and broken by the smallest id.  The rest
    retry on a coarser grid; once cells span the globe every point is compared with all others.
    """
    same_point = Window.partitionBy("complex_id")
    pending = positions.select("complex_id", "lat", "lon")
    found: list[DataFrame] = []
    size = cell
    offsets = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1)])
    while True:
        last_round = size >= 180.0
        probes = _cells(pending, size).withColumn("_bound", _outside_bound_mi(size))
        if last_round:
            others = positions.select(F.col("complex_id").alias("other"), F.col("lat").alias("o_lat"),
                                      F.col("lon").alias("o_lon"))
            cand = probes.join(others, F.col("complex_id") != F.col("other"))
        else:
            probes = (probes.withColumn("_o", F.explode(offsets))
                      .withColumn("ki", F.col("ci") + F.col("_o.di")).withColumn("kj", F.col("cj") + F.col("_o.dj")))
            others = _cells(positions, size).select(F.col("complex_id").alias("other"), F.col("lat").alias("o_lat"),
                                                   F.col("lon").alias("o_lon"), F.col("ci").alias("ki"),
                                                   F.col("cj").alias("kj"))
            cand = probes.join(others, ["ki", "kj"]).where(F.col("complex_id") != F.col("other"))
        dist = haversine_distance("lat", "lon", "o_lat", "o_lon", "mi")
        best = (cand.select("complex_id", "_bound", F.col("other").alias("nearest_id"), dist.alias("distance_mi"))
                .withColumn("_rank", F.row_number().over(same_point.orderBy("distance_mi", "nearest_id")))
                .where(F.col("_rank") <= count))
        if not last_round:
            last_wanted = F.max(F.when(F.col("_rank") == count, F.col("distance_mi"))).over(same_point)
            best = best.withColumn("_last", last_wanted).where(F.col("_last") < F.col("_bound"))
        best = cut_lineage(best.select("complex_id", "nearest_id", "distance_mi"))
        found.append(best)
        if last_round:
            break
        pending = cut_lineage(pending.join(best.select("complex_id"), "complex_id", "left_anti"))
        if pending.limit(1).count() == 0:
            break
        size = min(size * growth, 180.0)
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def run_nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    positions = complex_positions(latest_snapshot(read_raw(spark, tables_dir, "raw_stations")))
    return nearest_by_grid(positions)
