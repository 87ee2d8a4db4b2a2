"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has a bit for each bit of the 64-bit hashes of a text's word shingles: it is set if it is
set in over half of them.  Texts with the same fingerprint form one class, and classes are compared:

1. Fingerprints are cut into ``radius + 2`` parts.  Two that differ in ``radius`` bits at most agree in
   two parts or more, so they meet in the block of those parts.  Blocks spread the comparison over tasks.
2. A block with more than ``_TILE`` fingerprints is cut into tiles of equal population counts.  Two tiles are
   compared in a task of their own, unless their counts differ by more than ``radius``: then no pair can be near.
3. A comparison is exact: exclusive-or and bit count over whole numpy arrays.  Rows are sorted by population
   count, so a row is compared only until the counts are too far apart.

Every comparison returns links that span its connected fingerprints, never all near pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.storage import stored

#: Most fingerprints of a tile.
_TILE = 4096
#: Hashes whose bits are counted at once.
_HASHES_AT_ONCE = 1 << 14
_SEED = 42


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text's runs of ``words`` words, each counted as often as it occurs.

    Words are separated by ASCII white space, and only A-Z are lower-cased.  A text with fewer words is one run;
    one without words has the fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = memoryview(b" ".join(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(words, len(tokens))
    spans = zip(starts[:len(tokens) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans), np.uint64, len(tokens) - size + 1)
    set_in = np.zeros(64, np.int64)
    for first in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[first:first + _HASHES_AT_ONCE].astype("<u8")
        set_in += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_in * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3) -> DataFrame:
    """``(id, print)`` for every row, the fingerprint as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def _blocks(prints: DataFrame, radius: int) -> DataFrame:
    """Every fingerprint once in each block: the block's number holds two parts and which parts they are."""
    parts = radius + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, (a, b) in enumerate(combinations(range(parts), 2)):
        mask = masks[a] | masks[b]
        signed = mask - 2**64 if mask >= 2**63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("print").bitwiseAND(F.lit(signed))))
    return prints.select(F.explode(F.array(*keys)).alias("block"), "print", F.bit_count("print").alias("ones"))


def _comparisons(blocks: DataFrame, radius: int) -> DataFrame:
    """``(task, ones, print)``: what is compared together, at most two tiles for each task."""
    counts = blocks.groupBy("block", "ones").agg(F.count(F.lit(1)).alias("n"))
    large = stored(counts.groupBy("block").agg(F.sum("n").alias("n")).where(F.col("n") > _TILE).select("block"), "large_blocks")
    whole = blocks.join(large, "block", "left_anti").select(F.col("block").alias("task"), "ones", "print")
    if large.isEmpty():
        return whole
    members = blocks.join(large, "block")
    tiles = members.groupBy("block", "ones").agg(F.ceil(F.count(F.lit(1)) / _TILE).alias("pieces"))
    tiles = stored(tiles.select("block", "ones", "pieces", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")),
                   "tiles")
    one, two = tiles.alias("one"), tiles.alias("two")
    first, second = F.struct("one.ones", "one.piece"), F.struct("two.ones", "two.piece")
    pairs = one.join(two, F.col("one.block") == F.col("two.block")).where(
        F.col("two.ones").between(F.col("one.ones"), F.col("one.ones") + radius) & (first <= second))
    task = F.xxhash64("one.block", "one.ones", "one.piece", "two.ones", "two.piece")
    sides = F.array_distinct(F.array(first, second))
    pairs = pairs.select(F.col("one.block").alias("block"), task.alias("task"), F.explode(sides).alias("side")).select(
        "block", "task", F.col("side.ones").alias("ones"), F.col("side.piece").alias("piece"))
    placed = (members.join(tiles.select("block", "ones", "pieces").distinct(), ["block", "ones"])
              .withColumn("piece", F.pmod(F.xxhash64("print"), "pieces")))
    return whole.unionByName(placed.join(pairs, ["block", "ones", "piece"]).select("task", "ones", "print"))


def spanning_links(task: np.ndarray, ones: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what near fingerprints of the same task connect; rows are sorted by task and ``ones``."""
    root = np.arange(len(task))
    left, right = [], []
    rows, step = np.arange(len(task) - 1), 1
    while len(rows):
        other = rows + step
        rows = rows[(task[rows] == task[other]) & (ones[other] - ones[rows] <= radius)]
        other = rows + step
        near = np.bitwise_count(prints[rows] ^ prints[other]) <= radius
        a, b = rows[near], other[near]
        while len(a):
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            joined, chosen = np.unique(high, return_index=True)
            left.append(a[chosen])
            right.append(b[chosen])
            root[joined] = low[chosen]
            while (root[root] != root).any():
                root = root[root]
        step += 1
        rows = rows[rows + step < len(task)]
    none = np.zeros(0, np.int64)
    return prints[np.concatenate([none, *left])], prints[np.concatenate([none, *right])]


def near_prints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all those at most ``radius`` bits apart."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.zeros((3, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            a, b = spanning_links(rows[0], rows[1], rows[2].view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([waiting, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            done = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            yield links(np.ascontiguousarray(rows[:, :done]))
            waiting = rows[:, done:]
        yield links(np.ascontiguousarray(waiting))

    tasks = _comparisons(_blocks(prints, radius), radius).select("task", F.col("ones").cast("long").alias("ones"), "print")
    return tasks.repartition("task").sortWithinPartitions("task", "ones").mapInArrow(compare, "a long, b long")


def simhash_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3,
                       radius: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``radius`` bits; ``component_id`` is the smallest id
    that links lead to, its own included.  ``fingerprint`` has 16 hexadecimal digits.  Null and empty texts share the
    fingerprint 0.  Rows with a null id are kept and get the smallest id of the others, or null without any.
    """
    rows = stored(fingerprints(docs, id_column, text_column, words), "fingerprints")
    classes = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "fingerprint_classes")
    group = components(near_prints(classes.select("print"), radius)).withColumnRenamed("id", "print")
    grouped = classes.join(group, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    member = stored(grouped.join(smallest, "component").select("print", "component_id"), "fingerprint_groups")
    return rows.join(member, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
