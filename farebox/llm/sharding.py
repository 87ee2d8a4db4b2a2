"""Uniform shuffle of documents into shards of exact sizes.

The rows of each input partition are put in random order.  How many of them go to each shard is drawn
from the multivariate hypergeometric distribution, which is what a uniform shuffle of all rows would
give, so every shard gets exactly its size without any coordination.  Counts are drawn for groups of
partitions first and then, in tasks, for the partitions of each group.  The rows are exchanged and sorted by
a random number: its first part names a block of bounded size, and the blocks of a shard follow each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored

#: Partitions whose counts are drawn in one task.
_GROUP = 1000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items without replacement are good; exact for populations of any size.

    Probabilities relative to the mode follow from the ratio of neighbouring terms, and terms more than
    some twelve deviations away are below double precision.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    spread = 30 + int(12 * (drawn * (good / total) * (bad / total)) ** 0.5)
    up = np.arange(mode, min(high, mode + spread), dtype=float)
    down = np.arange(mode, max(low, mode - spread), -1, dtype=float)
    rising = np.cumprod((good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1)))
    falling = np.cumprod(down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1)))
    weights = np.concatenate((falling[::-1], [1.0], rising))
    return mode - len(falling) + int(np.searchsorted(np.cumsum(weights), rng.random() * weights.sum(), side="right"))


def shard_sizes(rows: int, shards: int) -> list[int]:
    """Sizes that differ by one at most."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def communication_matrix(rows: list[int], sizes: list[int], rng: np.random.Generator) -> np.ndarray:
    """Rows from each partition (down) to each shard (across) when the shards take ``sizes`` of these rows."""
    left = [int(n) for n in sizes]
    out = np.zeros((len(rows), len(left)), np.int64)
    for p, open_rows in enumerate(rows):
        rest = sum(left)
        for s in range(len(left)):
            rest -= left[s]
            out[p, s] = hypergeometric(rng, left[s], rest, open_rows)
            open_rows -= out[p, s]
        left = [n - int(m) for n, m in zip(left, out[p])]
    return out


def _routes(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each partition in ``counts(part, n)`` where its rows for each shard end, and how far they move to their arrival."""
    group = F.floor(F.col("part") / _GROUP)
    groups = sorted(tuple(r) for r in counts.groupBy(group).agg(F.sum("n")).collect())
    drawn = communication_matrix([n for _, n in groups], shard_sizes(sum(n for _, n in groups), shards), np.random.default_rng(seed))
    first = np.cumsum(drawn, axis=0) - drawn
    shares = {g: (drawn[i].tolist(), first[i].tolist()) for i, (g, _) in enumerate(groups)}

    def draw(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        sizes, start = shares[key[0]]
        parts = parts.sort_values("part")
        matrix = communication_matrix(parts["n"].tolist(), sizes, np.random.default_rng([seed, key[0] + 1]))
        until = np.cumsum(matrix, axis=1)
        earlier = np.cumsum(matrix, axis=0) - matrix + np.array(start)
        return pd.DataFrame({"to": parts["part"].to_numpy(), "until": until.tolist(), "shift": (earlier - until + matrix).tolist()})

    return counts.groupBy(group.alias("group")).applyInPandas(draw, "to int, until array<long>, shift array<long>")


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, block_rows: int = 100_000) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the place in the shard (gapless from 0).

    Every row is placed, whatever its columns hold; repeated rows are rows of their own.  An empty table gives
    empty shards.
    """
    local = (docs.select(F.struct(*docs.columns).alias("row"), F.spark_partition_id().alias("part"), F.rand(seed).alias("key"))
             .sortWithinPartitions("key").withColumn("at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    local = stored(local.drop("key"), "permuted")
    counts = stored(local.groupBy("part").agg(F.count(F.lit(1)).alias("n")), "partition_sizes")
    routes = stored(_routes(counts, shards, seed), "routes")
    blocks = max(1, -(-(counts.agg(F.sum("n")).first()[0] or 0) // (shards * block_rows)))
    arrival = F.col("at") + F.element_at("shift", F.col("shard") + 1)
    sent = (local.join(routes, F.col("part") == F.col("to"))
            .withColumn("shard", F.size(F.filter("until", lambda end: end <= F.col("at"))))
            .withColumn("key", F.xxhash64(arrival, "shard", F.lit(seed)))
            .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
            .select("row", "shard", "block", "key"))
    sizes = sent.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")), "block_starts")
    again = Window.partitionBy("shard", "block").orderBy("key")
    return (sent.withColumn("place", F.row_number().over(again) - 1).join(starts, ["shard", "block"])
            .select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot")))
