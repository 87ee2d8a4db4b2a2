"""Exact duplicates by distributed radix partitioning on the bytes of the texts.

Texts start in groups by their length.  At each level the members of a group are split by their next
bytes; a group leaves once it has a single member (unique) or its texts have ended (equal).  The levels
read ever wider runs of bytes, so their number grows with the logarithm of the longest text.  A
level counts its groups with a partial aggregation before the shuffle, so a text that a third of
all rows share costs no more than others, and only texts that still share their beginning travel on.
Equality rests on the bytes themselves, never on a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored

_FIRST_BYTES = 64
_WIDENING = 8


def one_spaced(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _equal_groups(texts: DataFrame) -> DataFrame | None:
    """(id, text_sha256, keep_id, group_size, copies) of every text that occurs more than once."""
    live = texts.select(F.octet_length("text").cast("long").alias("group"), "id", "text_sha256", F.col("text").cast("binary").alias("rest"))
    width, ended = _FIRST_BYTES, []
    while True:
        level = live.withColumn("digit", F.substring("rest", 1, width))
        groups = stored(level.groupBy("group", "digit", (F.length("rest") <= width).alias("end"))
                        .agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("keep_id"))
                        .where("group_size > 1").withColumn("next", F.monotonically_increasing_id()), "radix_groups")
        # Groups grow with the texts, so they are never a side to broadcast.
        level = stored(level.withColumn("end", F.length("rest") <= width).join(groups.hint("merge"), ["group", "digit", "end"])
                       .select(F.col("next").alias("group"), "id", "text_sha256", "end", "group_size", "keep_id",
                               F.expr(f"substring(rest, {width + 1})").alias("rest")), "radix_level")
        ended.append(level.where("end").select("id", "text_sha256", "keep_id", "group_size"))
        live = level.where("not end").select("group", "id", "text_sha256", "rest")
        if live.isEmpty():
            break
        width *= _WIDENING
    found = ended[0]
    for more in ended[1:]:
        found = found.unionByName(more)
    return found.groupBy("id", "text_sha256").agg(F.first("keep_id").alias("keep_id"),
                                                  F.first("group_size").alias("group_size"), F.count(F.lit(1)).alias("copies"))


def _with_groups(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, Column]:
    """The duplicated texts, and the digest under which a row of ``docs`` finds its entry."""
    digest = F.sha2(one_spaced(F.col(text_col)), 256)
    text = one_spaced(F.col(text_col))
    return _equal_groups(docs.select(F.col(id_col).alias("id"), digest.alias("text_sha256"), text.alias("text"))), digest


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after replacing each run of white space by one space; a
    null text is empty.  Of equal texts the row with the smallest id stays.  A row without an id
    stays only if no equal text has one.  An empty table gives an empty result.
    """
    groups, digest = _with_groups(docs, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), digest.alias("text_sha256"))
    same = rows["id"].eqNullSafe(groups["id"]) & (rows["text_sha256"] == groups["text_sha256"])
    keep = F.when(groups["group_size"].isNull(), rows["id"]).otherwise(groups["keep_id"])
    return rows.join(groups, same, "left").select(
        rows["id"].alias(id_col), keep.alias("keep_id"), F.coalesce(groups["group_size"], F.lit(1)).cast("long").alias("group_size"),
        rows["id"].eqNullSafe(keep).alias("kept"), rows["text_sha256"])


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    Rows that repeat both id and text count as copies too: an arbitrary one of them stays.
    """
    groups, digest = _with_groups(docs, id_col, text_col)
    groups = stored(groups, "equal_texts")
    leave = groups.where("copies > 1 or not id <=> keep_id").select(F.col("id").alias("_id"), F.col("text_sha256").alias("_digest"))
    again = groups.where("copies > 1 and id <=> keep_id").select(F.col("id").alias("_id"), F.col("text_sha256").alias("_digest"))
    same = docs[id_col].eqNullSafe(F.col("_id")) & (digest == F.col("_digest"))
    if again.isEmpty():
        return docs.join(leave.hint("merge"), same, "left_anti").select(docs.columns)
    once = docs.join(again, same, "inner").dropDuplicates(["_id", "_digest"]).select(docs.columns)
    return docs.join(leave.hint("merge"), same, "left_anti").unionByName(once)
