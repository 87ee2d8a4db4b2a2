"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected the same number of times.  The documents of a source are put
in order of size, their expected copies are summed along that order, one random offset per source is
added, and a document is emitted once for each whole number its own stretch crosses.  The offset decides
by a few documents how much a source gives, so of several offsets the one that comes nearest to the
target is taken.  Reruns take the same documents.

Positions come from a range partitioning by source and size, so a source with a third of all rows is
spread over many tasks; only one count per task and source is summed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored

#: Expected copies are whole multiples of 2 ** -_FRACTION_BITS, so sums along a source are exact.
_FRACTION_BITS = 24
#: Offsets that are tried for each source.
_OFFSETS = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_shares(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Each source's share of ``total`` by weight, at most ``most`` times its size.

    What a source cannot take is shared among the others by weight until none is above its limit.
    """
    shares, open_sources = {}, set(sizes)
    while open_sources:
        left = total - sum(shares.values())
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight >= most * sizes[s]}
        if not full:
            return shares | {s: left * weights[s] / weight for s in open_sources}
        shares |= {s: float(most * sizes[s]) for s in full}
        open_sources -= full
    return shares


def with_positions(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``: the row's place (from 0) in its group by ``order``."""
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("_task", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "in_order")
    parts = placed.groupBy("_task", group).agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    before = F.coalesce(F.sum("_rows").over(Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("_task").alias("_t"), F.col(group).alias("_g"), "_first", before.alias("_before"))
    # One row for each task and for each further group in it.
    return (placed.join(parts, (F.col("_task") == F.col("_t")) & F.col(group).eqNullSafe(F.col("_g")))
            .withColumn("position", F.col("_before") + F.col("_at") - F.col("_first"))
            .drop("_task", "_at", "_t", "_g", "_first", "_before"))


def with_copies(rows: DataFrame, source: str, size: str, weigh: Callable[[list], dict], share: float = 1.5,
                most: float = 2.0, order: str = "doc_id", seed: int = 0) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``copies``, the times the mix takes each row.

    ``weigh`` gets the names of the sources (null last) and returns a weight for each.  The mix takes
    ``share`` times all sizes together, and ``most`` times a source at most.  The list of sources, one
    number each, is held on the driver like the weights that it is given.  A null source is a source
    of its own; rows of size 0 and sources without any size add nothing.
    """
    placed = with_positions(rows, source, [size, order])
    sizes = {r[0]: r[1] for r in placed.groupBy(source).agg(F.sum(size)).collect()}
    names = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
    targets = capped_shares(sizes, weigh(names), share * sum(sizes.values()), most) if sizes else {}
    unit = 1 << _FRACTION_BITS
    plan = rows.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s]), round(unit * targets[s] / sizes[s]) if sizes[s] else 0) for s in names],
        "_source string, source_size long, target double, _step long")
    offset = F.pmod(F.xxhash64(F.coalesce(F.col("_source"), F.lit("")), F.lit(seed)), F.lit(unit))
    joined = placed.join(F.broadcast(plan.withColumn("_offset", offset)), F.col(source).eqNullSafe(F.col("_source")))

    def copies(start: Column) -> Column:
        crossed = [F.shiftright(start + steps * F.col("_step"), _FRACTION_BITS) for steps in (F.col("position") + 1, F.col("position"))]
        return crossed[0] - crossed[1]

    starts = [(F.col("_offset") + number * unit // _OFFSETS) % unit for number in range(_OFFSETS)]
    taken = joined.groupBy("_source").agg(F.first("target").alias("_target"), F.first("_offset").alias("_offset"),
                                          *[F.sum(copies(start) * F.col(size)).alias(f"_{i}") for i, start in enumerate(starts)])
    tries = F.array(*[F.struct(F.abs(F.col(f"_{i}") - F.col("_target")), start) for i, start in enumerate(starts)])
    best = stored(taken.select(F.col("_source").alias("_for"), F.array_min(tries)["col2"].alias("_start")), "offsets")  # one row a source
    return (joined.join(F.broadcast(best), F.col("_source").eqNullSafe(F.col("_for")))
            .withColumn("copies", copies(F.col("_start")).cast("int"))
            .drop("_source", "_step", "_offset", "position", "_for", "_start"))


def alternating_weights(names: list) -> dict:
    """Weights 5, 2 and 1 in turn."""
    return {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}


def mix_sources(docs: DataFrame, weigh: Callable[[list], dict] = alternating_weights, share: float = 1.5, most: float = 2.0,
                source: str = "source", text: str = "text", order: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it, columns as they were.

    Rows come in an order that depends on their hash alone, so every part of the result has all sources and sizes.
    """
    row = F.struct(*docs.columns).alias("_row")
    sized = docs.select(row, F.col(source).alias("_group"), F.col(order).alias("_id"), word_count(F.col(text)).alias("_size"))
    return (with_copies(sized, "_group", "_size", weigh, share, most, "_id", seed).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .withColumn("_order", F.xxhash64("_id", "_copy", F.col("_row")[text])).repartition("_order").sortWithinPartitions("_order")
            .select("_row.*"))
