"""Column expressions shared by the models.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Casts are strict whatever the session's ANSI setting: text that is present but unreadable raises
an error instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Hour bands of the day, bounds inclusive: (first hour, last hour, label).  Hours outside every
# band are overnight.
DAY_PERIODS = (
    (7, 9, "AM Peak"),
    (10, 16, "Midday"),
    (17, 19, "PM Peak"),
    (20, 23, "Evening"),
)
OVERNIGHT = "Overnight"

# Value that stands for NULL inside a hashed key, and the separator between key parts.
SURROGATE_NULL = "<null>"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ansi_enabled() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.ansi.enabled") == "true"


def strict_cast(c: Column | str, data_type: str, what: str = "value") -> Column:
    """Cast that fails the job on present-but-unreadable text, independent of ANSI mode.

    Under ANSI mode a plain cast already raises on unreadable text (and is the cheapest form);
    otherwise the cast is guarded explicitly.
    """
    c = col_of(c)
    if _ansi_enabled():
        return c.cast(data_type)
    typed = c.try_cast(data_type)
    return F.when(c.isNotNull() & typed.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot read {what} as {data_type}: "), c.cast("string")))
                  ).otherwise(typed)


def wallclock(c: Column | str) -> Column:
    """A feed stamp such as ``2024-01-07T08:00:00.000`` as a zone-less wall-clock timestamp."""
    return strict_cast(c, "timestamp_ntz", "stamp")


def stamp_date(c: Column | str) -> Column:
    """Calendar date written in a feed stamp or date text."""
    return F.to_date(wallclock(c))


def rounded_count(c: Column | str) -> Column:
    """A decimal count rounded half away from zero to a whole number ('2.5' -> 3, '-2.5' -> -3).

    Read as a decimal, because texts such as 'NaN' and '12d' are doubles but no counts.
    """
    return F.round(strict_cast(c, "decimal(38,18)", "count"), 0).cast("long")


def plain_integer(c: Column | str) -> Column:
    """Integer written as plain integer text; '12.0' or '' fail the job."""
    return strict_cast(c, "bigint", "integer")


def decimal_value(c: Column | str) -> Column:
    return strict_cast(c, "double", "decimal")


def month_of_text(c: Column | str) -> Column:
    """First day of the month written at the start of a stamp or date text (NULL for NULL)."""
    c = col_of(c)
    return F.to_date(F.substring(c, 1, 7), "yyyy-MM")


def time_period(hour: Column | str) -> Column:
    hour = col_of(hour)
    expr = None
    for lo, hi, label in DAY_PERIODS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OVERNIGHT)


def week_start(d: Column | str) -> Column:
    """Monday on or before a date."""
    d = col_of(d)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when either side is NULL or den is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
