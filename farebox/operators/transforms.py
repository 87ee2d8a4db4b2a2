"""Generic table transforms: spines, deduplication, unions, pivots and column utilities.

Each is a plain DataFrame-to-DataFrame function (or a row generator over ``spark.range``) that
Catalyst plans; none collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farebox.functions.columns import SURROGATE_NULL, col_of
from farebox.operators.ranking import ranked

_SPINE_UNITS = ("day", "week", "month", "quarter", "year", "hour", "minute", "second")


def spine_length(datepart: str, start, end) -> int:
    """Number of ``datepart`` boundaries crossed from ``start`` to ``end``; weeks begin on Monday."""

    def unit(moment) -> int:
        t = dt.datetime.fromisoformat(str(moment))
        days, months = t.toordinal() - 1, t.year * 12 + t.month - 1
        minutes = (days * 24 + t.hour) * 60 + t.minute
        return {"day": days, "week": days // 7, "month": months, "quarter": months // 3, "year": t.year,
                "hour": minutes // 60, "minute": minutes, "second": minutes * 60 + t.second}[datepart]

    return unit(end) - unit(start)


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """Column ``date_<datepart>``: start + i units for i in 0..n-1; the end is excluded."""
    if datepart not in _SPINE_UNITS:
        raise ValueError(f"unsupported datepart {datepart!r}")
    n = spine_length(datepart, start_date, end_date)
    if n <= 0:
        raise ValueError("date_spine needs an end after its start")
    name = f"date_{datepart}"
    i = F.col("id")
    if datepart in ("hour", "minute", "second"):
        base = F.lit(dt.datetime.fromisoformat(str(start_date))).cast("timestamp_ntz")
        value = F.timestamp_add(datepart.upper(), i, base)
    else:
        base = F.lit(dt.date.fromisoformat(str(start_date)[:10]))
        if datepart == "day":
            value = F.date_add(base, i.cast("int"))
        elif datepart == "week":
            value = F.date_add(base, (i * 7).cast("int"))
        else:
            months = {"month": 1, "quarter": 3, "year": 12}[datepart]
            value = F.add_months(base, (i * months).cast("int"))
    return spark.range(n).select(value.alias(name))


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """Keep the first row of each key in the given order; rows with NULLs are kept.

    Spark plans ``row_number() == 1`` as a partial then final window group limit, so each task
    keeps one row per key before the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def union_relations(dfs: list[DataFrame], names: list[str] | None = None,
                    column_override: dict[str, str] | None = None,
                    include: list[str] | None = None, exclude: list[str] | None = None,
                    source_column_name: str | None = "_source_relation",
                    where: str | None = None) -> DataFrame:
    """UNION ALL by name over the column superset, in first-seen order.

    A column missing from an input is NULL for its rows; every input is cast to the type the
    column has in the first input holding it (or to ``column_override``).  ``include`` and
    ``exclude`` are case-insensitive and exclusive; the filter ``where`` applies to each input.
    """
    if include and exclude:
        raise ValueError("include and exclude are mutually exclusive")
    if not dfs:
        raise ValueError("union_relations needs at least one input")
    names = names or [f"relation_{i}" for i in range(len(dfs))]
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    inc = {c.lower() for c in include or []}
    exc = {c.lower() for c in exclude or []}
    columns: dict[str, tuple[str, object]] = {}
    for df in dfs:
        for field in df.schema.fields:
            key = field.name.lower()
            if inc and key not in inc:
                continue
            if key in exc:
                continue
            if key not in columns:
                columns[key] = (field.name, override.get(key, field.dataType))
    parts = []
    for df, name in zip(dfs, names):
        present = {f.name.lower(): f.name for f in df.schema.fields}
        if where:
            df = df.where(where)
        cols = [F.lit(name).alias(source_column_name)] if source_column_name else []
        for key, (out_name, data_type) in columns.items():
            src = F.col(present[key]) if key in present else F.lit(None)
            cols.append(src.cast(data_type).alias(out_name))
        parts.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def like_to_regex(pattern: str) -> str:
    """SQL LIKE pattern (% and _) as an anchored case-insensitive regular expression."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "(?i)^" + "".join(out) + "$"


def relations_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "",
                         database: str | None = None) -> list[str]:
    """Catalog tables (and temporary views) whose names match a LIKE pattern, by ascending name."""
    rx = re.compile(like_to_regex(table_pattern))
    ex = re.compile(like_to_regex(exclude)) if exclude else None
    names = sorted({t.name for t in spark.catalog.listTables(database)
                    if rx.match(t.name) and not (ex and ex.match(t.name))})
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    return names


def union_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "",
                     database: str | None = None, **kwargs) -> DataFrame:
    """Find tables by name pattern and union them by column name, tagged with their names."""
    names = relations_by_pattern(spark, table_pattern, exclude, database)
    qualified = [f"{database}.{n}" if database else n for n in names]
    return union_relations([spark.table(q) for q in qualified], names=names, **kwargs)


def union_across_schemas(spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = "",
                         **kwargs) -> DataFrame:
    """Union the tables of every schema whose name matches, tagged ``schema.table`` in lower case."""
    schemas = re.compile(like_to_regex(schema_pattern))
    tables = re.compile(like_to_regex(table_pattern))
    left_out = re.compile(like_to_regex(exclude)) if exclude else None
    names = sorted(f"{db.name}.{t.name}" for db in spark.catalog.listDatabases() if schemas.match(db.name)
                   for t in spark.catalog.listTables(db.name)
                   if not t.isTemporary and tables.match(t.name) and not (left_out and left_out.match(t.name)))
    if not names:
        raise ValueError(f"no table matches {schema_pattern!r} and {table_pattern!r}")
    return union_relations([spark.table(n) for n in names], names=[n.lower() for n in names], **kwargs)


def pivot(df: DataFrame, group_by: list[str], column: str, values: list,
          agg: str = "sum", cmp: str = "=", prefix: str = "", suffix: str = "",
          then_value=1, else_value=0, distinct: bool = False, names: list[str] | None = None,
          value_column: Column | str | None = None) -> DataFrame:
    """One conditional aggregate per value; an absent cell is ``else_value`` (0 by default).

    ``names`` are the columns' names, in the order of ``values``; by default the values themselves.
    ``value_column``, when given, is the ``then`` value (so ``sum(when(c = v, x).otherwise(0))``).
    """
    c = F.col(column)
    then = col_of(value_column) if value_column is not None else F.lit(then_value)
    aggs = []
    for v, name in zip(values, names or values, strict=True):
        cond = {"=": c == F.lit(v), "!=": c != F.lit(v), "<>": c != F.lit(v), ">": c > F.lit(v),
                "<": c < F.lit(v), ">=": c >= F.lit(v), "<=": c <= F.lit(v)}[cmp]
        cell = F.when(cond, then).otherwise(F.lit(else_value) if else_value is not None else F.lit(None))
        if distinct:
            cell_agg = F.sum_distinct(cell) if agg == "sum" else F.count_distinct(cell)
        else:
            cell_agg = getattr(F, agg)(cell)
        aggs.append(cell_agg.alias(f"{prefix}{name}{suffix}"))
    return df.groupBy(*group_by).agg(*aggs)


def unpivot(df: DataFrame, cast_to: str = "string", exclude: list[str] | None = None,
            remove: list[str] | None = None, field_name: str = "field_name",
            value_name: str = "value") -> DataFrame:
    """Melt every column not kept (``exclude``) or dropped (``remove``); NULL values stay."""
    keep = list(exclude or [])
    drop = set(remove or [])
    melt = [c for c in df.columns if c not in keep and c not in drop]
    casted = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in melt])
    return casted.unpivot(keep, melt, field_name, value_name)


def column_values(df: DataFrame, column: str, order_by: str = "count desc",
                  max_records: int | None = None, where: str | None = None) -> DataFrame:
    """Distinct values with their row counts, most frequent first (ties by value, NULL first).

    Returns ``value``, ``n`` and ``rank`` without gaps or ties.  Any number of values is ranked in ranges.
    """
    src = df.where(where) if where else df
    counts = src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    if order_by == "count desc":
        order = [F.col("n").desc(), F.col("value").asc_nulls_first()]
    else:
        order = [F.col("value").asc_nulls_first()]
    values = ranked(counts, order, "rank")
    return values if max_records is None else values.where(F.col("rank") <= max_records)


def normalize_columns(df: DataFrame, exclude: list[str] | None = None, prefix: str = "",
                      suffix: str = "", empty_to_null: bool = True) -> DataFrame:
    """All columns but a case-insensitive exclusion list, renamed; '' becomes NULL in text columns."""
    exc = {c.lower() for c in exclude or []}
    cols = []
    for field in df.schema.fields:
        if field.name.lower() in exc:
            continue
        c = F.col(field.name)
        if empty_to_null and isinstance(field.dataType, StringType):
            c = F.nullif(c, F.lit(""))
        cols.append(c.alias(f"{prefix}{field.name}{suffix}"))
    return df.select(*cols)


def surrogate_key(fields: list[str | Column], nulls_as_empty: bool = False) -> Column:
    """Hex MD5 of the fields cast to text and joined by '-'.

    A NULL part becomes the empty text with ``nulls_as_empty``, else a fixed marker.
    """
    marker = F.lit("") if nulls_as_empty else F.lit(SURROGATE_NULL)
    parts = [F.coalesce(col_of(f).cast("string"), marker) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def safe_add(*cols: Column | str) -> Column:
    return reduce(lambda a, b: a + b, [F.coalesce(col_of(c), F.lit(0)) for c in cols])


def safe_subtract(*cols: Column | str) -> Column:
    cs = [F.coalesce(col_of(c), F.lit(0)) for c in cols]
    return reduce(lambda a, b: a - b, cs)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def width_bucket(value: Column | str, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket 1..n; 0 below ``min_value``; n + 1 at or above ``max_value``."""
    v = col_of(value).cast("double")
    width = (max_value - min_value) / num_buckets
    inner = (F.floor((v - F.lit(min_value)) / F.lit(width)) + 1).cast("long")
    return (F.when(v.isNull(), F.lit(None).cast("long"))
            .when(v < min_value, F.lit(0).cast("long"))
            .when(v >= max_value, F.lit(num_buckets + 1).cast("long"))
            .otherwise(F.least(inner, F.lit(num_buckets).cast("long"))))


# Mean earth radius of the great-circle distance, in miles, and miles-to-kilometres factor.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def haversine_distance(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                       lon2: Column | str, unit: str = "mi") -> Column:
    """Great-circle distance between two points in decimal degrees, in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    la1, lo1, la2, lo2 = (F.radians(col_of(c)) for c in (lat1, lon1, lat2, lon2))
    h = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    miles = 2 * EARTH_RADIUS_MI * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
    return miles * KM_PER_MILE if unit == "km" else miles


# Scheme prefixes removed before taking a URL's host; the path drops only the web schemes.
HOST_PREFIXES = ("android-app://", "http://", "https://")
PATH_PREFIXES = ("http://", "https://")


def _strip_all(c: Column, prefixes) -> Column:
    for p in prefixes:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


def url_host(url: Column | str) -> Column:
    s = _strip_all(col_of(url), HOST_PREFIXES)
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column | str) -> Column:
    s = _strip_all(col_of(url), PATH_PREFIXES)
    slash = F.instr(s, "/")
    rest = F.substr(s, slash + 1)
    no_slash = F.when(F.instr(s, "?") > 0, F.lit("")).otherwise(s)
    return F.when(slash > 0, F.split_part(rest, F.lit("?"), F.lit(1))).otherwise(no_slash)


def url_parameter(url: Column | str, parameter: str) -> Column:
    """Text after the first ``parameter=`` up to the next '&'; NULL when absent or empty."""
    u = col_of(url)
    key = f"{parameter}="
    pos = F.instr(u, key)
    value = F.split_part(F.substr(u, pos + len(key)), F.lit("&"), F.lit(1))
    return F.when(pos > 0, F.nullif(value, F.lit("")))
