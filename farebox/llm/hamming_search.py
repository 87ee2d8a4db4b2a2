"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into 16-bit segments, each with its own table.  Two codes whose segments all differ in more
than r bits differ in at least ``segments * (r + 1)`` bits altogether.  So a query looks up all values within
r bits of each of its segments, for r = 0, 1, ... , and checks the codes found there in full; it may stop as
soon as its k-th distance is below that bound, with nothing missed.

Codes and queries are dealt into blocks of bounded size, every block of queries meets every block of codes,
and each pair of blocks returns its k best per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored

_SEGMENT = 16
_CODES = 50_000
_QUERIES = 2_000


@cache
def _masks(radius: int) -> np.ndarray:
    every = np.arange(1 << _SEGMENT, dtype=np.uint32)
    return every[np.bitwise_count(every) == radius]


class SegmentIndex:
    """Tables of the codes of one block, ``codes`` being rows of 16-bit segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.codes = ids[order], codes[order]
        self.rows = [np.argsort(column, kind="stable") for column in self.codes.T]
        self.starts = [np.concatenate(([0], np.cumsum(np.bincount(column, minlength=1 << _SEGMENT)))) for column in self.codes.T]

    def nearest(self, own: int, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes other than ``own``; ties go to the smaller id."""
        found = self.ids == own
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for radius in range(_SEGMENT + 1):
            fresh = np.zeros(len(self.ids), dtype=bool)
            for segment, rows, starts in zip(code, self.rows, self.starts):
                values = _masks(radius) ^ np.uint32(segment)
                first, count = starts[values], starts[values + 1] - starts[values]
                first, count = first[count > 0], count[count > 0]
                fresh[rows[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]] = True
            new = np.flatnonzero(fresh & ~found)
            found[new] = True
            distance = np.bitwise_count(self.codes[new] ^ code).sum(axis=1, dtype=np.int64)
            rows, distance = np.concatenate((best[0], new)), np.concatenate((best[1], distance))
            order = np.lexsort((rows, distance))[:k]
            best = rows[order], distance[order]
            if len(order) == k and best[1][-1] < len(code) * (radius + 1):
                break
        return self.ids[best[0]], best[1]


def stored_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, code): one bit per component, set where it is positive, padded to whole segments.

    Rows without an id or vector, and empty vectors, are left out; null components count as not positive.
    The table is written to the shared folder.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = []
            for vector in batch["vector"]:
                bits = np.nan_to_num(np.asarray(vector, dtype=float)) > 0
                codes.append(np.packbits(np.pad(bits, (0, -len(bits) % _SEGMENT))).tobytes())
            yield pd.DataFrame({"id": batch["id"], "code": codes})

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return stored(rows.where("id is not null and size(vector) > 0").mapInPandas(run, "id long, code binary"), "codes")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, neighbour_id, distance): the k nearest codes of each query by Hamming distance.

    Both tables hold (id, code).  A code is no neighbour of itself; ties go to the smaller id; only codes of
    the same length are compared.  Repeated rows count as one.  A query has fewer than k rows if there are
    fewer other codes.
    """
    codes, queries = codes.dropDuplicates(["id"]), queries.dropDuplicates(["id"])
    parts, groups = max(1, -(-codes.count() // _CODES)), max(1, -(-queries.count() // _QUERIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    width = F.length("code").alias("width")
    asked = queries.select("id", "code", width, dealt(groups).alias("asked"), each(parts).alias("part"))
    held = codes.select("id", "code", width, each(groups).alias("asked"), dealt(parts).alias("part"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            segments = lambda rows: np.frombuffer(b"".join(rows["code"]), np.uint16).reshape(len(rows), -1)
            index = SegmentIndex(held["id"].to_numpy(), segments(held))
            for own, code in zip(asked["id"].to_numpy(), segments(asked)):
                ids, distance = index.nearest(own, code, k)
                out.append(pd.DataFrame({"query_id": own, "neighbour_id": ids, "distance": distance}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []}, dtype="int64")

    key = ["width", "asked", "part"]
    found = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(search, "query_id long, neighbour_id long, distance long")
    nearest = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", "distance"))
