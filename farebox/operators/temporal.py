"""Joins on time: what was valid at a moment, and what had happened last before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.sources.tables import workspace, write_table


def valid_at(rows: DataFrame, versions: DataFrame, key: str, date: str, starts: str, ends: str, bucket_days: int = 31) -> DataFrame:
    """``rows`` with the other columns of the version of their ``key`` that is valid on their ``date``.

    A version is valid from ``starts`` to the day before ``ends``; a null bound is open.  Versions of a key must
    not overlap.  Rows without a valid version are kept, with nulls.  A version is listed once for every
    ``bucket_days`` days it covers within the dates of ``rows``, and rows meet only versions of their own
    bucket, so a key with any number of versions is compared with few of them.
    """
    first, last = rows.agg(F.min(date), F.max(date)).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")

    def bucket(day):
        return F.floor(F.unix_date(day) / bucket_days)

    begin = F.greatest(F.coalesce(starts, first), first)
    end = F.least(F.coalesce(F.date_sub(F.col(ends), 1), last), last)
    listed = (versions.where(begin <= end).withColumn("_bucket", F.explode(F.sequence(bucket(begin), bucket(end))))
              .withColumnsRenamed({key: "_key", starts: "_starts", ends: "_ends"}))
    same = ((F.col(key) == F.col("_key")) & (bucket(F.col(date)) == F.col("_bucket"))
            & (F.col("_starts").isNull() | (F.col("_starts") <= F.col(date)))
            & (F.col("_ends").isNull() | (F.col(date) < F.col("_ends"))))
    return rows.join(listed, same, "left").drop("_key", "_bucket", "_starts", "_ends")


def last_before(rows: DataFrame, events: DataFrame, key: str, at: str, happened: str, tie: str) -> DataFrame:
    """``rows`` with ``event``, the last row of ``events`` with their ``key`` that ``happened`` not after their ``at``.

    Of events at the same moment the one with the greatest ``tie`` counts; ``event`` is null when there is none.
    Rows and events are sorted together once, in ranges.  Each range finds its events by itself, and the last
    event of earlier ranges is handed on, one row for each key and range, so a key may have any share of the rows.
    """
    event = F.struct(F.col(happened).alias("_happened"), F.col(tie).alias("_tie"), F.struct(*events.columns).alias("_row"))
    merged = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_own")).unionByName(
        events.where(F.col(happened).isNotNull()).select(F.col(key).alias("_key"), F.col(happened).alias("_at"), event.alias("_event")),
        allowMissingColumns=True)
    ranges = write_table(merged.repartitionByRange("_key", "_at").withColumn("_range", F.spark_partition_id()),
                         workspace(rows.sparkSession, "merged_by_time"))
    until_now = Window.partitionBy("_range", "_key").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (ranges.groupBy("_key", "_range").agg(F.max("_event").alias("_last"))
                 .select(F.col("_key").alias("_k"), F.col("_range").alias("_r"), F.max("_last").over(earlier).alias("_before")))
    found = (ranges.withColumn("_event", F.max("_event").over(until_now)).where("_own is not null")
             .join(handed_on, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_range") == F.col("_r"))))
    return found.select("_own.*", F.coalesce("_event", "_before")["_row"].alias("event"))
