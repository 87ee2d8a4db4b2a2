"""Keyed upserts and partition replacement on plain Parquet tables.

A keyed table is stored partitioned by a coarse column (an event month).  A merge reads only the
partitions the update touches (static partition pruning), keeps per key the row with the greatest
version (the update wins ties, so merging the same batch twice changes nothing) and writes the
result to the shared checkpoint folder.  Only then does it replace those partitions.

Replacing a partition deletes its old files before the new ones are in place.  A note beside the table
therefore names the written result until that is done, and the next merge finishes a stopped one
first, so no row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.sources.tables import cut_lineage, has_files, workspace, write_table


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds; Spark splits large ones."""
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _newest_rows(df: DataFrame, keys: list[str], *order) -> DataFrame:
    newest = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")


def finish_merge(spark: SparkSession, path: str, partition_col: str) -> None:
    """Put in place what a merge has written but not yet moved into the table; otherwise do nothing."""
    note, schema = f"{path.rstrip('/')}_unfinished", "result string"
    results = [r[0] for r in spark.read.schema(schema).parquet(note).collect()] if has_files(spark, note) else []
    for result in results:
        replace_partitions(spark.read.parquet(result), path, partition_col)
    if results:
        write_table(spark.createDataFrame([], schema), note)


def upsert_by_key(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                  partition_col: str, version_col: str) -> None:
    """Merge ``updates`` into the keyed table at ``path``: update matched keys, insert new ones.

    Keys and partitions compare NULL-safely.  Of several updates of a key the greatest version counts.
    Keys absent from ``updates`` keep their rows; nothing is deleted.  A target row survives a matched
    key only when its version is strictly greater.
    """
    finish_merge(spark, path, partition_col)
    schema, version = updates.schema, F.col(version_col).desc_nulls_last()
    merged = cut_lineage(_newest_rows(updates, keys, version))  # read by the partition list and the merge
    touched = [r[0] for r in merged.select(partition_col).distinct().collect()]
    if not touched:
        return
    if has_files(spark, path, schema):
        current = read_partitioned(spark, path, schema).where(
            F.col(partition_col).isin([t for t in touched if t is not None])
            | (F.col(partition_col).isNull() & F.lit(None in touched)))
        both = current.withColumn("_from_update", F.lit(0)).unionByName(merged.withColumn("_from_update", F.lit(1)))
        merged = _newest_rows(both, keys, version, F.col("_from_update").desc()).drop("_from_update")
    result = workspace(spark, "merges")
    write_table(merged, result)
    write_table(spark.createDataFrame([(result,)], "result string"), f"{path.rstrip('/')}_unfinished")
    finish_merge(spark, path, partition_col)
