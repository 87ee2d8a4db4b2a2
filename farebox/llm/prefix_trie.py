"""A trie of conversations that begin alike, to see what a shared prefix cache would save.

Every conversation has a prefix for each number of its first turns.  A distinct prefix is a node of the
trie, named by its smallest member and its depth.  Most prefixes belong to one conversation only, so they
are screened before anything is grouped:

1. Turns are digested where they are read; only digests are dealt to conversations, where each prefix gets
   the digest of all its turns.
2. A count-min sketch counts the digests.  It never counts too few, so an estimate of one proves that a
   prefix has one member.  Longer prefixes of that conversation then have one member too.
3. Such tails are answered where they are.  Only prefixes whose parent may be shared are shuffled and grouped
   exactly.

The nodes of one smallest member form a chain, and a conversation's path passes through one chain after
another.  So sums over subtrees take one row for each chain on a path and a running sum along each chain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.bitmaps import bitmap, bits_for, is_set
from farebox.llm.storage import stored

#: Counters of the sketch for each prefix and row of the sketch.
_COUNTERS_PER_PREFIX = 16
#: A prefix with this share of all prefixes or more is common; there are at most as many as the share goes into one.
_COMMON = 1000
_PREFIX = "conv_id long, depth long, one long, two long, up_one long, up_two long, chars long, last boolean"


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row for each conversation and depth from rows (conv_id, turn, chars, digest); a null digest is no turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.bool_() if n == "last" else pa.int64()) for n in
                            ("conv_id", "depth", "one", "two", "up_one", "up_two", "chars", "last")])
        open_row = None  # the last prefix so far of the conversation being read
        for batch in batches:
            rows = []
            for conv, chars, digest in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "chars", "digest"))):
                if open_row is None or open_row[0] != conv:
                    if open_row is not None:
                        rows.append((*open_row, True))
                    open_row = (conv, 0, *_halves(b""), None, None, 0)
                if digest is not None:
                    rows.append((*open_row, False))
                    _, depth, one, two = open_row[:4]
                    prefix = one.to_bytes(8, "little", signed=True) + two.to_bytes(8, "little", signed=True)
                    open_row = (conv, depth + 1, *_halves(prefix + digest), one, two, chars)
            yield _batch(rows, schema)
        yield _batch([(*open_row, True)] if open_row else [], schema)

    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("digest").isNotNull(), F.col("turn").asc_nulls_first(),
                                                              "digest")
    return dealt.select("conv_id", "chars", "digest").mapInArrow(run, _PREFIX)


def _halves(data: bytes) -> tuple[int, int]:
    digest = hashlib.blake2b(data, digest_size=16).digest()
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _maybe_shared(prefixes: DataFrame):
    """A function of a digest's two halves (not null): whether the sketch counts the digest more than once."""
    bits = bits_for(prefixes.count(), _COUNTERS_PER_PREFIX)
    mask = 2**bits - 1
    sketch_rows = []
    for half in ("one", "two"):
        counter = F.col(half).bitwiseAND(F.lit(mask))
        counts = prefixes.groupBy(counter.alias("counter")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sketch_rows.append(prefixes.sparkSession.sparkContext.broadcast(bitmap(counts, F.col("counter"), bits)))

    @F.pandas_udf("boolean")
    def more_than_once(one: pd.Series, two: pd.Series) -> pd.Series:
        found = [is_set(row.value, half.to_numpy() & mask)
                 for row, half in zip(sketch_rows, (one, two))]
        return pd.Series(found[0] & found[1])

    return more_than_once


def _with_members(prefixes: DataFrame) -> DataFrame:
    """Add each prefix's smallest member ``node`` and number of members ``n_convs``, grouped exactly."""
    groups = stored(prefixes.groupBy("one", "two").agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs")),
                    "prefix_groups")
    least = max(prefixes.count() // _COMMON, 2)
    common = F.broadcast(groups.where(F.col("n_convs") > least))  # fewer than _COMMON rows
    rare = groups.where(F.col("n_convs") <= least)
    spread = prefixes.join(common, ["one", "two"], "left")
    return spread.where("node is not null").unionByName(
        spread.where("node is null").drop("node", "n_convs").join(rare, ["one", "two"]))


def _joined_ids_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each node's rows (node, depth, conv_id), joined by commas.

    Ids stream through the hash in order, so a node of any number of conversations takes constant memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "depth", "ends_sha256"]
        key, digest = None, None
        for batch in batches:
            done = []
            for (node, depth), ids in batch.groupby(["node", "depth"], sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if (node, depth) == key:
                    digest.update(b"," + text)
                    continue
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = (node, depth), hashlib.sha256(text)
            yield pd.DataFrame(done, columns=names)
        if key is not None:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=names)

    dealt = ends.select("node", "depth", "conv_id").repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id")
    return dealt.mapInPandas(run, "conv_id long, depth long, ends_sha256 string")


def _subtree_sums(nodes: DataFrame, paths: DataFrame, weights: list[str]) -> DataFrame:
    """Replace each weight of ``nodes`` by its sum over the node's subtree."""
    own = nodes.groupBy("conv_id").agg(*[F.sum(w).alias(w) for w in weights]).where(" or ".join(f"{w} > 0" for w in weights))
    passed = paths.where("node <> conv_id").groupBy("conv_id", "node").agg(F.max("depth").alias("depth"))
    inflow = (passed.join(own, "conv_id").groupBy(F.col("node").alias("conv_id"), "depth")
              .agg(*[F.sum(w).alias(f"{w}_below") for w in weights]))
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return nodes.join(inflow, ["conv_id", "depth"], "left").withColumns(
        {w: F.sum(F.col(w) + F.coalesce(f"{w}_below", F.lit(0))).over(below) for w in weights}).drop(*[f"{w}_below" for w in weights])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Every distinct prefix of the conversations in ``turns``, one row each.

    Turns are ordered by ``turn_column``, null first; turns with the same number take an order that depends on
    their role and text alone.  A null role or text counts as empty, rows without an id are left out.
    ``conversations`` names conversations by id that may have no turns; they end at the root.

    Returns ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, the smallest member of the prefix one
    turn shorter; ``n_convs``, members; ``n_children``; ``n_leaves``, nodes without children in the subtree;
    ``saved_tokens``, over the subtree, code points of the last text that members after the first one repeat;
    ``ends_sha256``, a digest of the conversations that end here.  No conversations give no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col(id_column).cast("long").alias("conv_id"), F.col(turn_column).alias("turn"),
                        F.char_length(text).cast("long").alias("chars"), digest.alias("digest"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_column).cast("long").alias("conv_id")), allowMissingColumns=True)
    prefixes = stored(_prefixes(rows.where("conv_id is not null")), "prefixes")

    shared = _maybe_shared(prefixes)
    above = [F.coalesce(half, F.lit(0)) for half in ("up_one", "up_two")]
    marked = stored(prefixes.withColumn("_shared", (F.col("depth") == 0) | shared(*above)), "screened_prefixes")
    alone = F.lit(1).cast("long")
    tails = marked.where("not _shared").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), alone.alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"), alone.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"))

    path = Window.partitionBy("conv_id").orderBy("depth")
    parent = F.when(F.lag("depth").over(path) == F.col("depth") - 1, F.lag("node").over(path))
    paths = stored(_with_members(marked.where("_shared").drop("_shared", "up_one", "up_two")).withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.coalesce(parent, "conv_id"))), "prefix_paths")
    nodes = paths.where("node = conv_id")
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    counted = nodes.join(children, ["conv_id", "depth"], "left").withColumn(
        "n_children", F.when(F.col("n_convs") == 1, (~F.col("last")).cast("long")).otherwise(F.coalesce("n_children", F.lit(0))))
    # A tree has one leaf more than its nodes have children beyond their first.
    weighed = stored(counted.withColumns({"forks": F.greatest(F.col("n_children") - 1, F.lit(0)),
                                          "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}), "prefix_nodes")
    summed = _subtree_sums(weighed, paths, ["forks", "saved_tokens"])
    ends = _joined_ids_digest(paths.where("last"))
    return summed.join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("forks") + 1).alias("n_leaves"), "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")).unionByName(tails)
