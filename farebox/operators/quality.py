"""Generic data-quality checks.

Each check takes DataFrames and returns its violations as a DataFrame: empty means pass.  Grouped
checks aggregate with partial aggregation; ordered checks (sequences, ranges) window within their
groups only.  ``failures`` turns a violations frame into the check's failure count, and
``check_summary`` into one ``(check_name, failures, status)`` row without collecting it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _by(by: list[str] | None) -> list[str]:
    return list(by or [])


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """Whole rows outside either optional bound; NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    return df.where(F.coalesce(bad, F.lit(False)))


def expression_is_true(df: DataFrame, expression: str | Column, column: str | None = None) -> DataFrame:
    """Rows where the expression is false; NULL passes.  With ``column``, it is a suffix like '= 1'."""
    if column is not None:
        cond = F.expr(f"`{column}` {expression}")
    else:
        cond = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~F.coalesce(cond, F.lit(True)))


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Values equal to '' after optional trimming of spaces, tabs and line breaks; NULL passes."""
    c = F.col(column)
    value = F.regexp_replace(c, r"^\s+|\s+$", "") if trim_whitespace else c
    return df.select(value.alias(column)).where(F.col(column) == "")


def not_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct forbidden values present, as ``value_field``; NULL passes."""
    return (df.where(F.col(column).isin(values)).select(F.col(column).alias("value_field"))
            .distinct())


def at_least_one(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Groups with no non-NULL value (an empty ungrouped table fails)."""
    by = _by(by)
    if by:
        return (df.groupBy(*by).agg(F.count(column).alias("filler_column"))
                .where("filler_column = 0"))
    # Ungrouped: one non-NULL value is enough, so stop reading at the first one.
    found = df.where(F.col(column).isNotNull()).limit(1)
    return (found.agg(F.count(F.lit(1)).alias("filler_column")).where("filler_column = 0"))


def not_constant(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Groups whose non-NULL values take exactly one distinct value; all-NULL passes."""
    return (df.groupBy(*_by(by)).agg(F.count_distinct(column).alias("filler_column"))
            .where("filler_column = 1"))


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        by: list[str] | None = None) -> DataFrame:
    """Groups whose share of non-NULL values is outside ``[at_least, at_most]``."""
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double"))
    out = df.groupBy(*_by(by)).agg(share.alias("not_null_proportion"))
    p = F.col("not_null_proportion")
    return out.where((p < at_least) | (p > at_most))


def unique_combination_of_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key tuples held by more than one row; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            .select(*columns))


def recency(df: DataFrame, field: str, datepart: str, interval: int, as_of,
            ignore_time_component: bool = False, by: list[str] | None = None) -> DataFrame:
    """Groups whose latest ``field`` is strictly before ``as_of`` minus ``interval`` units."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), as_of_col)
    value = F.col(field).cast("timestamp_ntz")
    if ignore_time_component:
        value = F.to_date(value)
        threshold = F.to_date(threshold)
    out = (df.groupBy(*_by(by)).agg(F.max(value).alias("most_recent"))
           .withColumn("threshold", threshold))
    return out.where(F.col("most_recent") < F.col("threshold"))


def _counts(df: DataFrame, by: list[str], count_name: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name))


def _both_counts(a: DataFrame, b: DataFrame, name_a: str, name_b: str) -> DataFrame:
    """Row counts of two tables as one row, from a single aggregate over their tagged union."""
    side = F.col("_side")
    tagged = a.select(F.lit(1).alias("_side")).unionByName(b.select(F.lit(2).alias("_side")))
    return tagged.agg(F.count_if(side == 1).alias(name_a), F.count_if(side == 2).alias(name_b))


def equal_rowcount(a: DataFrame, b: DataFrame, by: list[str] | None = None,
                   strict: bool = False) -> DataFrame:
    """Per group: ``count_a``, ``count_b`` and ``diff_count`` (full outer join of the counts).

    Keys compare with plain equality, so a NULL key gives one row from each side; ``diff_count``
    is NULL when a side is missing.  With ``strict`` keys compare NULL-safely and a missing side
    counts as zero rows.
    """
    by = _by(by)
    ca = _counts(a, by, "count_a").select(*[F.col(k).alias(f"{k}_a") for k in by], "count_a")
    cb = _counts(b, by, "count_b").select(*[F.col(k).alias(f"{k}_b") for k in by], "count_b")
    if by:
        eq = [(ca[f"{k}_a"].eqNullSafe(cb[f"{k}_b"]) if strict else ca[f"{k}_a"] == cb[f"{k}_b"])
              for k in by]
        joined = ca.join(cb, reduce(lambda x, y: x & y, eq), "full")
    else:
        joined = _both_counts(a, b, "count_a", "count_b")
    count_a, count_b = F.col("count_a"), F.col("count_b")
    if strict:
        count_a, count_b = F.coalesce(count_a, F.lit(0)), F.coalesce(count_b, F.lit(0))
    keys = [f"{k}_a" for k in by] + [f"{k}_b" for k in by]
    return joined.select(*keys, "count_a", "count_b", F.abs(count_a - count_b).alias("diff_count"))


def fewer_rows_than(a: DataFrame, b: DataFrame, by: list[str] | None = None,
                    strict: bool = False) -> DataFrame:
    """Per group: ``count_our_model``, ``count_comparison_model`` and ``row_count_delta``.

    The delta is a - b when a has more rows, 1 when equal, 0 when fewer, NULL when a side is
    missing (``strict`` counts a missing side as zero rows).
    """
    by = _by(by)
    ca = _counts(a, by, "count_our_model").select(*[F.col(k).alias(f"{k}_a") for k in by],
                                                  "count_our_model")
    cb = _counts(b, by, "count_comparison_model").select(*[F.col(k).alias(f"{k}_b") for k in by],
                                                         "count_comparison_model")
    if by:
        eq = [(ca[f"{k}_a"].eqNullSafe(cb[f"{k}_b"]) if strict else ca[f"{k}_a"] == cb[f"{k}_b"])
              for k in by]
        joined = ca.join(cb, reduce(lambda x, y: x & y, eq), "full")
    else:
        joined = _both_counts(a, b, "count_our_model", "count_comparison_model")
    x, y = F.col("count_our_model"), F.col("count_comparison_model")
    if strict:
        x, y = F.coalesce(x, F.lit(0)), F.coalesce(y, F.lit(0))
    keys = [f"{k}_a" for k in by] + [f"{k}_b" for k in by]
    return joined.select(*keys, "count_our_model", "count_comparison_model",
                         surplus_rows(x, y).alias("row_count_delta"))


def surplus_rows(ours: Column, theirs: Column) -> Column:
    """How far ``ours`` is from being the smaller count: the surplus, 1 when equal, 0 when smaller, else NULL."""
    return F.when(ours == theirs, F.lit(1)).when(ours < theirs, F.lit(0)).otherwise(ours - theirs).cast("long")


def relationships_where(df: DataFrame, column: str, to: DataFrame, field: str,
                        from_condition: str | Column | None = None,
                        to_condition: str | Column | None = None) -> DataFrame:
    """Non-NULL child keys without a parent after both filters, one row per child row."""
    child = df.where(from_condition) if from_condition is not None else df
    parent = to.where(to_condition) if to_condition is not None else to
    child = child.where(F.col(column).isNotNull()).select(F.col(column).alias("id"))
    parent = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("_parent")).distinct()
    return (child.join(parent, child["id"] == parent["_parent"], "left_anti")
            .select("id", F.lit(None).cast("string").alias("right_id")))


def equality(a: DataFrame, b: DataFrame, compare_columns: list[str] | None = None,
             exclude_columns: list[str] | None = None, precision: int | None = None) -> DataFrame:
    """Symmetric set difference tagged ``which_diff``; repeated rows are invisible.

    With ``precision`` (other than 0) numeric columns are rounded first.
    """
    if compare_columns is None:
        exc = {c.lower() for c in exclude_columns or []}
        cols_a = [c for c in a.columns if c.lower() not in exc]
        cols_b = {c.lower() for c in b.columns if c.lower() not in exc}
        if {c.lower() for c in cols_a} != cols_b:
            raise ValueError("equality needs the same columns on both sides")
        compare_columns = cols_a

    def prep(df: DataFrame) -> DataFrame:
        cols = []
        for name in compare_columns:
            field = df.schema[name]
            c = F.col(name)
            if precision and field.dataType.typeName() in ("double", "float", "decimal"):
                c = F.round(c.cast("decimal(38,9)"), precision)
            cols.append(c.alias(name))
        return df.select(*cols)

    return _one_sided(prep(a), prep(b), compare_columns)


def _one_sided(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct tuples found on one side only, tagged ``which_diff``, from one grouped union.

    Grouping treats NULLs as equal and makes repeats invisible, so this is the symmetric set
    difference with a single shuffle (two ``subtract`` calls would shuffle four times).
    """
    side = F.col("_side")
    tagged = (a.select(*columns, F.lit(1).alias("_side"))
              .unionByName(b.select(*columns, F.lit(2).alias("_side"))))
    seen = tagged.groupBy(*columns).agg(F.max(side == 1).alias("_in_a"), F.max(side == 2).alias("_in_b"))
    which = F.when(~F.col("_in_b"), "a_minus_b").when(~F.col("_in_a"), "b_minus_a")
    return (seen.select(which.alias("which_diff"), *columns).where(F.col("which_diff").isNotNull()))


def equality_failures() -> Column:
    """Failure count of ``equality``: rows plus the imbalance between the two tags."""
    a = F.count_if(F.col("which_diff") == "a_minus_b")
    b = F.count_if(F.col("which_diff") == "b_minus_a")
    return F.count(F.lit(1)) + F.abs(a - b)


def cardinality_equality(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """``(value, num_rows)`` pairs found on one side only; NULL is one value."""
    ca = df.groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("num_rows"))
    cb = to.groupBy(F.col(field).alias(column)).agg(F.count(F.lit(1)).alias("num_rows"))
    return _one_sided(ca, cb, [column, "num_rows"]).drop("which_diff")


def sequential_values(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                      by: list[str] | None = None, previous_name: str | None = None,
                      output: list[str] | None = None) -> DataFrame:
    """Rows whose value is not the previous value (in sorted order) plus one step.

    Gaps and repeats both fail; the first row of each group passes.  The window sorts all rows of a
    ``by`` group; use ``sequential_gaps`` where a value repeats in many rows.
    """
    by = _by(by)
    prev = previous_name or f"previous_{column}"
    c = F.col(column)
    out = df.withColumn(prev, F.lag(c).over(Window.partitionBy(*by).orderBy(c)))
    out = out.where(F.col(prev).isNotNull() & ~c.eqNullSafe(_next_value(F.col(prev), interval, datepart)))
    return out.select(*(output or [*by, column, prev]))


def _next_value(c: Column, interval: int, datepart: str | None) -> Column:
    return F.timestamp_add(datepart.upper(), F.lit(interval), c) if datepart else c + F.lit(interval)


def sequential_gaps(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                    by: list[str] | None = None, previous_name: str | None = None) -> DataFrame:
    """``sequential_values`` where values repeat: rows are counted per value before the window.

    Of n rows with one value, n - 1 follow an equal row and fail.  The window sees each value of a
    group once, so a station's hours are sorted, never its raw rows.
    """
    by = _by(by)
    prev = previous_name or f"previous_{column}"
    c, before = F.col(column), F.col("_before")
    values = (df.groupBy(*by, column).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.lag(c).over(Window.partitionBy(*by).orderBy(c))))
    gap = F.array(F.when(~c.eqNullSafe(_next_value(before, interval, datepart)), before))
    repeats = F.array_repeat(c, (F.col("_rows") - 1).cast("int"))
    return (values.select(*by, column, F.explode(F.concat(gap, repeats)).alias(prev))
            .where(F.col(prev).isNotNull()))


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str,
                              partition_by: list[str] | None = None, gaps: str = "allowed",
                              zero_length_range_allowed: bool = False) -> DataFrame:
    """Rows whose range is empty or inverted, or that overlap (or, per ``gaps``, miss) the next.

    Returns the bound columns, the next lower bound, ``is_last_record`` and both rule flags.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    by = _by(partition_by)
    lo, hi = F.col(lower), F.col(upper)
    w_up = Window.partitionBy(*by).orderBy(lo.asc_nulls_first(), hi.asc_nulls_first())
    w_down = Window.partitionBy(*by).orderBy(lo.desc_nulls_last(), hi.desc_nulls_last())
    part = F.struct(*[F.col(b) for b in by]) if len(by) > 1 else (F.col(by[0]) if by else F.lit(None))
    out = df.select(
        part.alias("partition_by_col"),
        lo.alias("lower_bound"), hi.alias("upper_bound"),
        F.lead(lo).over(w_up).alias("next_lower_bound"),
        (F.row_number().over(w_down) == 1).alias("is_last_record"),
    )
    lb, ub, nxt = F.col("lower_bound"), F.col("upper_bound"), F.col("next_lower_bound")
    first_rule = (lb <= ub) if zero_length_range_allowed else (lb < ub)
    second = {"allowed": ub <= nxt, "not_allowed": ub == nxt, "required": ub < nxt}[gaps]
    out = out.withColumn("lower_bound_less_than_upper_bound", F.coalesce(first_rule, F.lit(False)))
    out = out.withColumn("upper_bound_less_than_or_equal_to_next_lower_bound",
                         F.coalesce(second, F.col("is_last_record")))
    return out.where(~F.col("lower_bound_less_than_upper_bound")
                     | ~F.col("upper_bound_less_than_or_equal_to_next_lower_bound"))


def column_constraints(df: DataFrame, column: str, not_null: bool = False, unique: bool = False,
                       accepted_values: list | None = None) -> DataFrame:
    """Findings ``(test, column_name, value, n)``: NULLs, repeated values, values outside a list."""
    c = F.col(column)
    parts = []
    if not_null:
        parts.append(df.where(c.isNull()).agg(F.count(F.lit(1)).alias("n"))
                     .where("n > 0")
                     .select(F.lit("not_null").alias("test"), F.lit(column).alias("column_name"),
                             F.lit(None).cast("string").alias("value"), "n"))
    if unique:
        parts.append(df.where(c.isNotNull()).groupBy(c.cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                     .select(F.lit("unique").alias("test"), F.lit(column).alias("column_name"),
                             "value", "n"))
    if accepted_values is not None:
        parts.append(df.where(c.isNotNull() & ~c.isin(accepted_values))
                     .groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit("accepted_values").alias("test"),
                             F.lit(column).alias("column_name"), "value", "n"))
    if not parts:
        raise ValueError("column_constraints needs at least one test")
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_summary(name: str, violations: DataFrame, failures: Column | None = None) -> DataFrame:
    """One row ``(check_name, failures, status)`` for a check's violations, as a lazy aggregate."""
    fail = failures if failures is not None else F.count(F.lit(1))
    return (violations.agg(F.coalesce(fail.cast("long"), F.lit(0)).alias("failures"))
            .select(F.lit(name).alias("check_name"), "failures",
                    F.when(F.col("failures") > 0, "fail").otherwise("pass").alias("status")))
