"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of ``links(a, b)``; the component is its smallest id.

    Each round points every vertex at the smallest id next to it and redraws the links between
    those.  A vertex and its target stay linked, so no connection is lost, and rounds grow with the
    logarithm of a component's width.  Every round's tables are written to the shared folder.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .where("a < b").distinct(), "links")
    labels = None
    while True:
        ends = links.select(F.col("a").alias("id"), F.col("b").alias("next")).unionByName(
            links.select(F.col("b").alias("id"), F.col("a").alias("next")))
        target = stored(ends.groupBy("id").agg(F.least(F.min("next"), F.col("id")).alias("target")), "targets")
        if labels is None:
            labels = target.withColumnRenamed("target", "component")
        else:
            moved = target.withColumnRenamed("id", "component")
            labels = stored(labels.join(moved, "component", "left")
                            .select("id", F.coalesce("target", "component").alias("component")), "labels")
        a = target.select(F.col("id").alias("a"), F.col("target").alias("to_a"))
        b = target.select(F.col("id").alias("b"), F.col("target").alias("to_b"))
        links = stored(links.join(a, "a").join(b, "b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .where("a < b").distinct(), "links")
        if links.isEmpty():
            return labels
