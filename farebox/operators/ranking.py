"""Places and running totals over a whole table, without sorting it in one task.

Rows are dealt to ranges of the sort order and stored.  Each range is then numbered by itself, starting
after the rows of all ranges before it.  Only one row a range passes through Spark's driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.sources.tables import broadcast_small_by_key, workspace, write_table


def ranked(df: DataFrame, order: list[Column], place: str = "place", total_of: str | None = None) -> DataFrame:
    """Add ``place``, 1 to n in the given order, which should leave no ties between different rows.

    With ``total_of``, a column without negative or null values, also add ``running_<column>``, its sum over this
    and all smaller places, and ``running_share``, that sum's part of the whole (null if the whole is 0).
    """
    amount = F.col(total_of) if total_of else F.lit(0)
    ranges = write_table(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), workspace(df.sparkSession, "ranked"))
    sizes = sorted(ranges.groupBy("_range").agg(F.count(F.lit(1)), F.sum(amount.cast("long"))).collect())
    before = [[0, *accumulate(r[i] for r in sizes)] for i in (1, 2)]
    starts = df.sparkSession.createDataFrame([(r[0], before[0][i], before[1][i]) for i, r in enumerate(sizes)],
                                             "_range int, _rows long, _amount long")
    own = Window.partitionBy("_range").orderBy(*order)
    out = ranges.join(broadcast_small_by_key(starts), "_range").withColumn(place, F.row_number().over(own) + F.col("_rows"))
    if total_of:
        running = F.sum(amount).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("_amount")
        out = out.withColumn(f"running_{total_of}", running).withColumn(
            "running_share", F.try_divide(F.col(f"running_{total_of}").cast("double"), F.lit(float(before[1][-1]))))
    return out.drop("_range", "_rows", "_amount")
