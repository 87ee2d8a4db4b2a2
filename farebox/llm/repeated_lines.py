"""Removing passages that repeat across documents, by windows of three lines and by windows of words.

Lines are compared after trimming; blank lines neither count nor break a window.  Each run of three lines
gives one hash.  Passages that do not fill three lines are found by their words, wherever they begin or end:
of the hashes of all runs of 32 words, the smallest among each 19 neighbours is kept.  The choice depends on
the words alone, so any 50 words in a row that two texts share give both the same hash at least once, and
only up to 18 words at either end of a shared passage can stay.

For every hash that occurs more than once the first occurrence (smallest id, then place) stays, and what any
later occurrence covers is removed, overlapping windows together.  Counting per hash is a partial aggregation,
and the positions to remove are joined to documents by id, so a passage in a third of all documents is no
heavier than others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.shingles import mix, text_hashes, word_hashes
from farebox.llm.storage import stored

_LINES = 3
#: Words of a window, and neighbouring windows of which one is kept.
_WORDS, _NEIGHBOURS = 32, 19
_FACTORS = mix(np.arange(1, 6, dtype=np.uint64)) | np.uint64(1)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _kept_lines(text: str) -> list[str]:
    return [line for line in text.split("\n") if line.strip()]


def _line_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and hash of every three lines."""
    lines = [_kept_lines(t or "") for t in texts.to_pylist()]
    counts = np.array([len(own) for own in lines])
    hashes = text_hashes([line.strip() for own in lines for line in own])
    owner = np.repeat(np.arange(len(lines)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.flatnonzero(place + _LINES <= counts[owner])
    joint = np.zeros(len(at), np.uint64)
    for i in range(_LINES):
        joint = mix(joint + hashes[at + i] * np.uint64(2 * i + 1))
    return owner[at], place[at], joint


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _word_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and hash of the kept windows of words."""
    owners, places, windows = [], [], []
    for owner, words in enumerate(word_hashes(texts)):
        if len(words) < _WORDS + _NEIGHBOURS - 1:
            continue
        sums = words
        for level, factor in enumerate(_FACTORS):
            sums = sums[:-(1 << level)] * factor + sums[1 << level:]
        sums = mix(sums)
        # A window is kept if it is the smallest of any neighbourhood, so if the largest of their minima is its own.
        edge = np.full(_NEIGHBOURS - 1, ~np.uint64(0))
        minima = np.concatenate((edge, ~_lowest(sums, _NEIGHBOURS), edge))
        kept = np.flatnonzero(~_lowest(minima, _NEIGHBOURS) == sums)
        owners.append(np.full(len(kept), owner))
        places.append(kept)
        windows.append(sums[kept])
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(places), np.concatenate(windows)


def _windows(texts: DataFrame) -> DataFrame:
    """(id, hash, size, place, window) of rows (id, text, hash): the lines or words, ``size`` of them, that begin at each place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                for size, found in ((_LINES, _line_windows(part.column(1))), (_WORDS, _word_windows(part.column(1)))):
                    owner, place, window = found
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(owner)), part.column(2).take(pa.array(owner)), pa.array(np.full(len(owner), size, np.int32)),
                         pa.array(place.astype(np.int32)), pa.array(window.view(np.int64))], names=["id", "hash", "size", "place", "window"])

    return texts.mapInArrow(run, "id long, hash long, size int, place int, window long")


def _rest(text: str, lines: set[int], words: np.ndarray) -> tuple[str, list[int]]:
    """The text without some lines and stretches of words (first << 32 | last), and the places of lines that are gone."""
    cuts = []
    if len(words):
        spans = [m.span() for m in _WORD.finditer(text)]
        for stretch in sorted(s for s in words.tolist() if s & 0xFFFFFFFF < len(spans)):
            begin, end = spans[stretch >> 32][0], spans[stretch & 0xFFFFFFFF][1]
            if cuts and begin <= cuts[-1][1] + 1:
                cuts[-1][1] = max(cuts[-1][1], end)
            else:
                cuts.append([begin, end])
    place, start, cut, out, gone = -1, 0, 0, [], []
    for line in text.split("\n"):
        end = start + len(line)
        if not line.strip():
            out.append(line)
        else:
            place += 1
            while cut < len(cuts) and cuts[cut][1] <= start:
                cut += 1
            left, at, i = [], start, cut
            while i < len(cuts) and cuts[i][0] < end:
                left.append(text[at:max(at, cuts[i][0])])
                at, i = min(end, cuts[i][1]), i + 1
            left = "".join([*left, text[at:end]])
            if place in lines or not left.strip():
                gone.append(place)
            else:
                out.append(left)
        start = end + 1
    return "\n".join(out), gone


def _without(text: pd.Series, lines: pd.Series, words: pd.Series) -> pd.DataFrame:
    rests = [(t, None) if t is None or own is None else _rest(t, set(own), stretches) for t, own, stretches in zip(text, lines, words)]
    return pd.DataFrame({"text": pd.Series([t for t, _ in rests], dtype=object), "gone": pd.Series([g for _, g in rests], dtype=object)})


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with its texts cleaned, and ``removed_lines``: places of the non-blank lines that are gone.

    A later occurrence that overlaps the first one in the same document leaves that one alone.  Words are
    compared without regard to white space and the case of ASCII letters.  Rows without an id, and texts with
    fewer than three lines and 50 words, stay as they are.  Rows that repeat an id and text count as one and
    are treated alike; rows that repeat an id only are documents of their own.
    """
    text_hash = F.xxhash64(text_col)
    windows = stored(_windows(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), text_hash.alias("hash"))), "line_windows")
    repeated = stored(windows.groupBy("window").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("times"))
                      .where("times > 1").select("window", "first_id"), "repeated")
    found = stored(windows.join(repeated, "window"), "repeated_windows")
    kept = stored(found.where("id = first_id").groupBy("window").agg(F.min(F.struct("hash", "place")).alias("first"))
                  .select("window", F.col("first.hash").alias("first_hash"), F.col("first.place").alias("first_place")), "first_places")
    own = (F.col("id") == F.col("first_id")) & (F.col("hash") == F.col("first_hash"))
    begin = F.when(own, F.greatest("place", F.col("first_place") + F.col("size"))).otherwise(F.col("place"))
    last = F.col("place") + F.col("size") - 1
    covered = F.when(F.col("size") == _LINES, F.sequence("begin", "last").cast("array<long>")).otherwise(
        F.array(F.shiftleft(F.col("begin").cast("long"), 32).bitwiseOR(F.col("last").cast("long"))))
    removed = (found.join(kept, "window").where(~own | (F.col("place") > F.col("first_place")))
               .withColumns({"begin": begin, "last": last}).where("begin <= last")
               .select("id", "hash", "size", F.explode(covered).alias("part"))
               .groupBy("id", "hash").agg(F.collect_set(F.when(F.col("size") == _LINES, F.col("part"))).alias("_lines"),
                                          F.collect_set(F.when(F.col("size") == _WORDS, F.col("part"))).alias("_words"))
               .withColumnsRenamed({"id": "_id", "hash": "_hash"}))
    clean = F.pandas_udf(_without, "text string, gone array<int>")
    touched = F.col("_lines").isNotNull()
    # The places grow with the documents, so they are never a side to broadcast.
    return (docs.drop("removed_lines").join(removed.hint("merge"), (F.col(id_col) == F.col("_id")) & (text_hash == F.col("_hash")), "left")
            .drop("_id", "_hash")
            .withColumn("_clean", clean(F.when(touched, F.col(text_col)), "_lines", "_words"))
            .withColumn(text_col, F.coalesce("_clean.text", text_col))
            .withColumn("removed_lines", F.coalesce("_clean.gone", F.array().cast("array<int>")))
            .drop("_lines", "_words", "_clean"))
