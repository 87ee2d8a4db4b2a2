"""Near-duplicate documents by bottom-k sketches of one hash function.

Each text's distinct word shingles are hashed once.  Its sketch is the ``k`` smallest hashes, which
is a uniform sample of the set, and the sketch of a union is the ``k`` smallest of both sketches.

1. Texts with the same shingle set form one class; only one member of a class is compared.
2. Inverted lists of the retained values give overlaps.  Two sets with a similarity of 0.8 share at
   least ``_SHARED`` of their retained values (all but about one pair in a million), so a document
   is listed only under its rarest values: among those, every similar pair still meets, while
   documents that merely quote the same passage do not.
3. Every member of a list is compared with the list's most typical member, its leader: the sketch
   of the union estimates the similarity, and pairs that may be similar are confirmed on full sets.
4. Members that are not in the same component as the rest of their leader's group are then compared
   with the other members, in blocks of bounded size that return a spanning set of links only.

So a group of any number of copies costs one comparison a member, and no list is cut short.
Components are found by propagating the smallest id along the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.shingles import mix, shingles, word_hashes
from farebox.llm.storage import stored

#: Least share of the retained values that similar sets have in common, for a similarity of 0.8.
_SHARED = 0.55
#: Most shingles that one side of a block of comparisons holds; a longer document is a block alone.
_BLOCK_SHINGLES = 1_000_000


def _needed(size: Column) -> Column:
    return F.greatest(F.lit(1), F.floor(size * F.lit(_SHARED)).cast("int"))


def _fingerprints(docs: DataFrame, words: int, k: int) -> DataFrame:
    """Per row of (id, text): set size, a 128-bit key of the set and its sketch."""
    schema = "id long, n long, key1 long, key2 long, sketch array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, sketches = [], [], [], []
            for text in word_hashes(batch.column(1)):
                own = shingles(text, words)
                bits = mix(own.view(np.uint64))
                sizes.append(len(own))
                one.append(bits.sum(dtype=np.uint64))
                two.append(np.bitwise_xor.reduce(bits * np.uint64(0x9E3779B97F4A7C15) ^ (bits >> np.uint64(29)))
                           if len(own) else np.uint64(0))
                sketches.append(own[:k])
            at = np.concatenate(([0], np.cumsum([len(s) for s in sketches]))).astype(np.int32)
            values = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(sizes, np.int64)),
                 pa.array(np.array(one, np.uint64).view(np.int64)), pa.array(np.array(two, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(values))],
                names=["id", "n", "key1", "key2", "sketch"])

    return docs.mapInArrow(run, schema)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row of (id, text): the full shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                sets = [shingles(t, words) for t in word_hashes(part.column(1))]
                at = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(sets)))],
                    names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _union_estimate(a: str, b: str, k: int) -> Column:
    """Share of the union's sketch that both sets hold: an unbiased estimate of their similarity."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return both / F.size(union)


def _links_within(similarity: int):
    """Function of one block of comparisons: a spanning set of the links between its documents.

    Documents near the group's leader are one component from the start, so only the others are
    looked up in the block's inverted lists of shingles, which count exact overlaps.
    """

    def run(block: pd.DataFrame) -> pd.DataFrame:
        ids, near = block["id"].to_numpy(), block["near"].to_numpy(dtype=bool)
        sets = list(block["shingles"])
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        parent = np.arange(len(sets))
        if near.any():
            parent[near] = np.flatnonzero(near)[0]

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        found = []
        for i in np.flatnonzero(~near):
            first = np.searchsorted(values, sets[i], side="left")
            count = np.searchsorted(values, sets[i], side="right") - first
            at = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
            both = np.bincount(owner[at], minlength=len(sets))
            for j in np.flatnonzero(100 * both >= similarity * (sizes[i] + sizes - both)):
                if root(i) != root(j):
                    parent[root(i)] = root(j)
                    found.append((ids[i], ids[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def similar_links(classes: DataFrame, docs: DataFrame, words: int, similarity: int, k: int) -> DataFrame:
    """Links ``(a, b)`` that connect all classes with the given similarity in percent.

    ``classes``: id, n (set size) and sketch of one document for each distinct set; ``docs``: the
    texts by id.
    """
    retained = classes.select("id", "n", F.explode("sketch").alias("value"))
    repeated = retained.groupBy("value").agg(F.count(F.lit(1)).alias("listed")).where("listed > 1")
    shared = (retained.join(repeated, "value").groupBy("id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("listed", "value"))).alias("values"),
                   F.sum("listed").alias("typical")))
    needed = _needed(F.least("n", F.lit(k)))
    listed = stored(shared.where(F.size("values") >= needed)
                    .select("id", "n", "typical",
                            F.slice("values.value", F.lit(1), F.size("values") - needed + 1).alias("values")),
                    "listed")

    entries = listed.select("id", "typical", F.explode("values").alias("value"))
    leaders = (entries.groupBy("value")
               .agg(F.max(F.struct("typical", (-F.col("id")).alias("negative"))).alias("top"),
                    F.count(F.lit(1)).alias("members"))
               .where("members > 1").select("value", (-F.col("top.negative")).alias("leader")))
    sketches = classes.select("id", "sketch")
    groups = stored(entries.join(leaders, "value").where("id <> leader").select("leader", "id").distinct()
                    .join(sketches, "id")
                    .join(sketches.select(F.col("id").alias("leader"), F.col("sketch").alias("of_leader")), "leader")
                    .select("leader", "id", _union_estimate("sketch", "of_leader", k).alias("estimate")), "groups")

    compared = groups.select("id").unionByName(groups.select(F.col("leader").alias("id"))).distinct()
    # These ids grow with the documents, so they are never a side to broadcast.
    sets = stored(_full_sets(docs.join(compared.hint("merge"), "id", "left_semi").select("id", "text"), words), "sets")

    both = F.size(F.array_intersect("shingles", "of_leader"))
    near = (groups.where(F.col("estimate") >= _SHARED).join(sets, "id")
            .join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("of_leader")), "leader")
            .where(100 * both >= similarity * (F.size("shingles") + F.size("of_leader") - both))
            .select("leader", "id", F.lit(True).alias("near")))
    near = stored(near, "near")

    members = (groups.select("leader", "id").join(near.distinct(), ["leader", "id"], "left")
               .select("leader", "id", F.coalesce("near", F.lit(False)).alias("near"))
               .join(listed.select("id", "n"), "id"))
    weight = lambda own: F.ceil(F.sum(F.when(own, F.col("n")).otherwise(0)) / _BLOCK_SHINGLES).cast("int")
    blocks = (members.groupBy("leader")
              .agg(weight(~F.col("near")).alias("others"), weight(F.col("near")).alias("close"),
                   F.count(F.lit(1)).alias("members"))
              .where("others > 0 and members > 1").drop("members"))
    draw = lambda first, count: first + F.pmod(F.xxhash64("id"), F.greatest(count, F.lit(1))).cast("int")
    partners = F.sequence(F.lit(0), F.when(F.col("near"), F.col("others")).otherwise(F.col("others") + F.col("close")) - 1)
    tasks = (members.join(blocks, "leader")
             .withColumn("block", F.when(F.col("near"), draw(F.col("others"), F.col("close")))
                         .otherwise(draw(F.lit(0), F.col("others"))))
             .withColumn("partner", F.explode(partners))
             .select("leader", "id", "near", F.least("block", "partner").alias("one"),
                     F.greatest("block", "partner").alias("two")))
    rest = (tasks.join(sets, "id").groupBy("leader", "one", "two")
            .applyInPandas(_links_within(similarity), "a long, b long"))
    return near.select(F.col("leader").alias("a"), F.col("id").alias("b")).unionByName(rest)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: int = 80, k: int = 64) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``similarity`` percent (80 or more); ``component_id`` is the smallest id reachable and
    ``kept`` marks the row that has it.  Texts without words and null texts have an empty set and no
    links.  Rows without an id are linked with nothing and kept (``component_id`` null).  Rows that
    repeat an id share its fate.  An empty table gives an empty result.
    """
    if similarity < 80:
        raise ValueError("sketches are sized for a similarity of 80 percent or more")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = stored(_fingerprints(texts, words, k), "sketches")
    key = ["n", "key1", "key2"]
    classes = stored(prints.where("n > 0 and id is not null").groupBy(*key)
                     .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")), "classes")
    component = components(similar_links(classes, texts, words, similarity, k))
    found = (classes.select(*key, F.col("id").alias("first")).join(component.withColumnRenamed("id", "first"), "first", "left")
             .select(*key, F.coalesce("component", "first").alias("component")))
    reached = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (prints.select("id", *key).join(found, key, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), reached.alias("component_id"),
                    F.col("id").eqNullSafe(reached).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         similarity: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they were."""
    dropped = near_duplicates(docs, id_col, text_col, words, similarity).where("not kept").select(id_col).distinct()
    return docs.join(dropped.hint("merge"), id_col, "left_anti").select(docs.columns)
