"""Data-quality checks.

Every check is a lazy ``DataFrame -> DataFrame`` returning the offending rows;
its failure count is the number of those rows unless noted.  Checks only
aggregate or filter, so each runs as one distributed job and only counts ever
reach the driver (see ``quality_report``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Groups = Sequence[str]

# Date and time parts accepted by the time-based checks.
DATEPARTS = ("microsecond", "millisecond", "second", "minute", "hour", "day", "week",
             "month", "quarter", "year")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(df: DataFrame, group_by: Groups):
    return df.groupBy(*group_by) if group_by else df.groupBy()


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged and as often as they occur."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value occurring in more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each combination of ``columns`` occurring more than once; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(*columns))


def check_accepted_values(df: DataFrame, column, values: Sequence, name: str = "value_field") -> DataFrame:
    """Distinct non-NULL values outside the allow-list, with their counts."""
    c = _c(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias("n_records")))


def check_not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values that appear on the deny-list."""
    return (df.where(F.col(column).isin(list(values)))
            .select(F.col(column).alias("value_field")).distinct())


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows outside optional bounds (values or Column expressions).

    A NULL value passes; with no bounds nothing fails.
    """
    c = F.col(column)
    bad = []
    if min_value is not None:
        lo = _c(min_value) if isinstance(min_value, Column) else F.lit(min_value)
        bad.append(c < lo if inclusive else c <= lo)
    if max_value is not None:
        hi = _c(max_value) if isinstance(max_value, Column) else F.lit(max_value)
        bad.append(c > hi if inclusive else c >= hi)
    if not bad:
        return df.where(F.lit(False))
    return df.where(reduce(lambda a, b: a | b, bad))


def check_expression(df: DataFrame, expression: str, column: str | None = None) -> DataFrame:
    """Rows for which the SQL predicate is false; an unknown result passes.

    With ``column`` the expression is a suffix such as ``'> 0'``.
    """
    text = f"{column} {expression}" if column else expression
    return df.where(~F.expr(text))


# Unicode white space, as Java's (?U)\s knows it.
_BLANK = r"(?U)\A\s*\z"


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Values that are empty, after trimming all Unicode white space by default."""
    c = F.col(column)
    cond = c.rlike(_BLANK) if trim_whitespace else (c == F.lit(""))
    return df.where(cond).select(c)


def check_at_least_one(df: DataFrame, column: str, group_by: Groups = ()) -> DataFrame:
    """Groups in which ``column`` has no non-NULL value."""
    return (_group(df, group_by).agg(F.count(column).alias("non_null_count"))
            .where(F.col("non_null_count") == 0))


def check_not_constant(df: DataFrame, column: str, group_by: Groups = ()) -> DataFrame:
    """Groups in which ``column`` holds exactly one distinct non-NULL value."""
    return (_group(df, group_by).agg(F.count_distinct(column).alias("distinct_values"))
            .where(F.col("distinct_values") == 1))


def check_not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                              group_by: Groups = ()) -> DataFrame:
    """Groups whose share of non-NULL values is outside [at_least, at_most]."""
    share = (F.count(column).cast("double") / F.count(F.lit(1)).cast("double"))
    return (_group(df, group_by).agg(share.alias("not_null_proportion"))
            .where((F.col("not_null_proportion") < F.lit(float(at_least)))
                   | (F.col("not_null_proportion") > F.lit(float(at_most)))))


def _shift(c: Column, datepart: str, amount: int) -> Column:
    if datepart not in DATEPARTS:
        raise ValueError(f"unknown datepart {datepart!r}")
    return F.timestamp_add(datepart, F.lit(amount), c)


def check_recency(df: DataFrame, field: str, datepart: str, interval: int,
                  as_of: dt.datetime, group_by: Groups = (),
                  ignore_time_component: bool = False) -> DataFrame:
    """Groups whose newest ``field`` is older than ``as_of`` minus the interval.

    ``as_of`` stands for "now" and is a parameter so results are repeatable.
    """
    threshold = _shift(F.lit(as_of).cast("timestamp"), datepart, -int(interval))
    newest = F.max(field)
    if ignore_time_component:
        threshold = F.to_date(threshold)
        newest = F.to_date(newest)
    out = _group(df, group_by).agg(newest.alias("most_recent")).withColumn("threshold", threshold)
    return out.where(F.col("most_recent") < F.col("threshold"))


def check_sequential_values(df: DataFrame, column: str, interval: int = 1,
                            datepart: str | None = None, group_by: Groups = (),
                            previous_name: str | None = None) -> DataFrame:
    """Rows that are not their predecessor (in ``column`` order) plus the step.

    Equal values fail; the first row of each group passes.  Each group is one
    window partition, so ``group_by`` should bound the group size (a market's
    snapshots, for instance).  Without ``group_by`` the predecessor is found
    per value range (``operators.ordered``), never in a single task.
    """
    from pyspark.sql import Window

    prev = previous_name or f"previous_{column}"
    if group_by:
        w = Window.partitionBy(*group_by).orderBy(F.col(column))
        out = df.select(*group_by, column).withColumn(prev, F.lag(column).over(w))
    else:
        from marketlake.operators.ordered import with_previous
        out = with_previous(df.select(column), [column], [column], prefix="_p_") \
            .withColumnRenamed(f"_p_{column}", prev)
    expected = (_shift(F.col(prev), datepart, int(interval)) if datepart
                else F.col(prev) + F.lit(interval))
    return out.where(F.col(prev).isNotNull() & ~(F.col(column) == expected))


def check_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: Groups = (),
                           gaps: str = "allowed", zero_length_range_allowed: bool = False,
                           keep: Sequence[str] = ()) -> DataFrame:
    """Ranges that are inverted or overlap the next range of their partition.

    Sorted by (lower, upper), each range's upper bound must be ``<=``
    (gaps allowed), ``=`` (gaps not allowed) or ``<`` (gaps required) the
    next lower bound; the last range of a partition is exempt.  A NULL bound
    fails.
    """
    from pyspark.sql import Window

    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    order_cols = [F.col(lower), F.col(upper), *[F.col(k) for k in keep]]
    nxt = "next_" + lower
    base = df.select(*dict.fromkeys([*partition_by, *keep, lower, upper]))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order_cols)
        out = (base.withColumn(nxt, F.lead(lower).over(w))
               .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    else:
        from marketlake.operators.ordered import with_next
        out = with_next(base, [lower, upper, *keep], [lower], prefix="next_")
    lo, hi, nx = F.col(lower), F.col(upper), F.col(nxt)
    inverted = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    order = {"allowed": hi <= nx, "not_allowed": hi == nx, "required": hi < nx}[gaps]
    ok = F.coalesce(inverted, F.lit(False)) & (F.col("_is_last") | F.coalesce(order, F.lit(False)))
    return out.where(~ok).drop("_is_last")


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                        from_condition: str | None = None, to_condition: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent, after a filter on each side."""
    c = child.where(F.expr(from_condition)) if from_condition else child
    p = parent.where(F.expr(to_condition)) if to_condition else parent
    keys = p.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (c.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def _counts(df: DataFrame, group_by: Groups, name: str) -> DataFrame:
    if group_by:
        return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name)).withColumn("_g", F.lit(1))


def _compare_counts(a: DataFrame, b: DataFrame, group_by: Groups, strict: bool) -> DataFrame:
    keys = list(group_by) or ["_g"]
    ca, cb = _counts(a, group_by, "first_rows"), _counts(b, group_by, "second_rows")
    if strict:
        cond = reduce(lambda x, y: x & y, [ca[k].eqNullSafe(cb[k]) for k in keys])
    else:
        cond = reduce(lambda x, y: x & y, [ca[k] == cb[k] for k in keys])
    joined = ca.join(cb, cond, "full")
    out = joined.select(*[F.coalesce(ca[k], cb[k]).alias(k) for k in keys],
                        "first_rows", "second_rows")
    if strict:
        out = out.fillna(0, ["first_rows", "second_rows"])
    return out if group_by else out.drop("_g")


def check_equal_rowcount(a: DataFrame, b: DataFrame, group_by: Groups = (),
                         strict: bool = False) -> DataFrame:
    """Row counts of two tables for every group and their absolute difference.

    A group found on one side only scores 0 (``strict=True`` counts it as
    zero rows instead).  The failure count is the sum of ``diff_count``.
    """
    out = _compare_counts(a, b, group_by, strict)
    diff = F.coalesce(F.abs(F.col("first_rows") - F.col("second_rows")), F.lit(0)).cast("bigint")
    return out.withColumn("diff_count", diff)


def check_fewer_rows(a: DataFrame, b: DataFrame, group_by: Groups = (), strict: bool = False) -> DataFrame:
    """Requires ``a`` to have strictly fewer rows than ``b`` in every group.

    ``row_count_delta`` is the excess, 1 on a tie and otherwise 0; the failure
    count is its sum.
    """
    out = _compare_counts(a, b, group_by, strict)
    fa, fb = F.col("first_rows"), F.col("second_rows")
    delta = (F.when(fa > fb, fa - fb).when(fa == fb, F.lit(1)).otherwise(F.lit(0))).cast("bigint")
    return out.withColumn("row_count_delta", delta)


def check_table_equality(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Symmetric set difference over ``columns`` (default: all of ``a``'s),
    tagged ``a_minus_b`` or ``b_minus_a`` in ``which_diff``.

    Duplicates do not count and NULLs compare equal, as in SQL ``EXCEPT``.
    """
    cols = list(columns or a.columns)
    sa, sb = a.select(*cols), b.select(*cols)
    return (sa.subtract(sb).select(F.lit("a_minus_b").alias("which_diff"), *cols)
            .unionByName(sb.subtract(sa).select(F.lit("b_minus_a").alias("which_diff"), *cols)))


def check_cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs that differ between two columns' frequency tables."""
    fa = a.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    fb = b.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return fa.subtract(fb).unionByName(fb.subtract(fa))


# The project's fifteen checks, as (model, test, columns).
PROJECT_CHECKS = [
    ("staging", "not_null", ("market_slug",)),
    ("staging", "not_null", ("data_extracted_at",)),
    ("dimension", "unique", ("market_slug",)),
    ("dimension", "not_null", ("market_slug",)),
    ("stats_fact", "unique_combination", ("market_slug", "data_extracted_at")),
    ("stats_fact", "not_null", ("market_slug",)),
    ("stats_fact", "not_null", ("data_extracted_at",)),
    ("outcomes_fact", "unique_combination", ("market_slug", "outcome_title", "data_extracted_at")),
    ("outcomes_fact", "not_null", ("market_slug",)),
    ("outcomes_fact", "not_null", ("outcome_title",)),
    ("outcomes_fact", "not_null", ("data_extracted_at",)),
    ("mart", "unique_combination", ("market_slug", "outcome_title", "data_extracted_at")),
    ("mart", "not_null", ("market_slug",)),
    ("mart", "not_null", ("outcome_title",)),
    ("mart", "not_null", ("data_extracted_at",)),
]


def check_id(model: str, test: str, columns: Sequence[str]) -> str:
    return f"{model}:{test}:{'+'.join(columns)}"


_THRESHOLD_OPS = {">": "__gt__", ">=": "__ge__", "<": "__lt__", "<=": "__le__", "=": "__eq__",
                  "==": "__eq__", "!=": "__ne__", "<>": "__ne__"}


def _threshold(condition: str, failures: Column) -> Column:
    """``failures`` tested against a condition such as ``'> 0'`` or ``'>= 10'``."""
    text = condition.strip()
    for op in sorted(_THRESHOLD_OPS, key=len, reverse=True):
        if text.startswith(op):
            value = float(text[len(op):].strip())
            return getattr(failures, _THRESHOLD_OPS[op])(F.lit(value))
    raise ValueError(f"unsupported threshold {condition!r}")


def quality_report(models: dict[str, DataFrame], checks=PROJECT_CHECKS,
                   where: dict[str, str] | None = None,
                   thresholds: dict[str, tuple[str, str]] | None = None,
                   severity: dict[str, str] | None = None) -> DataFrame:
    """One status row per check: check_id, model, test, failures, status.

    ``where`` optionally filters a model's rows before checking (for example
    to check only the rows of one load).  ``thresholds`` maps a check id to
    ``(warn_if, error_if)`` conditions on the failure count (default
    ``('> 0', '> 0')``); ``severity`` set to ``'warn'`` for a check caps its
    status at ``warn``.  Status is ``error``, ``warn`` or ``pass``.

    All not-NULL checks of a model are evaluated in a single aggregate; key
    checks are one grouped count each.  The result is one small lazy
    DataFrame; only its rows reach the driver.
    """
    where = where or {}
    thresholds = thresholds or {}
    severity = severity or {}
    parts = []
    by_model: dict[str, list] = {}
    for model, test, cols in checks:
        by_model.setdefault(model, []).append((test, tuple(cols)))
    for model, items in by_model.items():
        df = models[model]
        if model in where:
            df = df.where(F.expr(where[model]))
        nulls = [cols for test, cols in items if test == "not_null"]
        if nulls:
            agg = df.agg(*[F.count_if(F.col(c[0]).isNull()).alias(f"n{i}") for i, c in enumerate(nulls)])
            stack = ", ".join(f"'{check_id(model, 'not_null', c)}', n{i}" for i, c in enumerate(nulls))
            parts.append(agg.selectExpr(f"stack({len(nulls)}, {stack}) AS (check_id, failures)"))
        for test, cols in items:
            if test == "unique":
                bad = check_unique(df, cols[0])
            elif test == "unique_combination":
                bad = check_unique_combination(df, cols)
            elif test == "not_null":
                continue
            else:
                raise ValueError(f"unknown test {test!r}")
            parts.append(bad.agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(check_id(model, test, cols)).alias("check_id"), "failures"))
    meta = [(check_id(m, t, c), m, t) for m, t, c in checks]
    union = reduce(DataFrame.unionByName, parts)
    spark = union.sparkSession
    meta_df = spark.createDataFrame(meta, "check_id string, model string, test string")
    out = meta_df.join(union, "check_id", "left").withColumn("failures", F.col("failures").cast("bigint"))
    status = F.lit("pass")
    for cid, _, _ in meta:
        warn_if, error_if = thresholds.get(cid, ("> 0", "> 0"))
        is_cid = F.col("check_id") == F.lit(cid)
        err = _threshold(error_if, F.col("failures"))
        if severity.get(cid) == "warn":
            err = F.lit(False)
        status = (F.when(is_cid & err, F.lit("error"))
                  .when(is_cid & _threshold(warn_if, F.col("failures")), F.lit("warn"))
                  .otherwise(status))
    return out.select("check_id", "model", "test", "failures", status.alias("status"))


@dataclass(frozen=True)
class Check:
    """A declared check: any function of this module applied to the rows of one model.

    ``failing`` returns the offending rows of ``model`` after the row filter
    ``where``.  The failures are their number, or the sum of ``measure`` for
    checks that compare counts.  The status is ``error`` above ``error_above``
    failures if the severity is ``error``, otherwise ``warn`` above ``warn_above``.
    ``error_share`` allows errors up to that share of the checked rows on top.
    """

    check_id: str
    model: str
    failing: Callable[[DataFrame], DataFrame]
    where: str | None = None
    severity: str = "error"
    warn_above: int = 0
    error_above: int = 0
    measure: str | None = None
    error_share: float = 0.0

    def status_row(self, models: dict[str, DataFrame]) -> DataFrame:
        rows = models[self.model]
        bad = self.failing(rows.where(self.where) if self.where else rows)
        failures = F.coalesce(F.sum(self.measure), F.lit(0)) if self.measure else F.count(F.lit(1))
        status = F.when(F.col("failures") > self.warn_above, "warn").otherwise("pass")
        if self.severity == "error":
            status = F.when(F.col("failures") > self.error_above, "error").otherwise(status)
        return bad.agg(failures.cast("bigint").alias("failures")).select(
            F.lit(self.check_id).alias("check_id"), F.lit(self.model).alias("model"),
            F.lit(self.severity).alias("severity"), "failures", status.alias("status"))


def check_report(models: dict[str, DataFrame], suite: Sequence[Check]) -> DataFrame:
    """One status row for every check of ``suite``."""
    wrong = [c.check_id for c in suite if c.severity not in ("error", "warn")]
    if wrong:
        raise ValueError(f"severity must be 'error' or 'warn': {wrong}")
    return reduce(DataFrame.unionByName, [c.status_row(models) for c in suite])


def group_check_report(rows: DataFrame, suite: Sequence[Check], group: str) -> DataFrame:
    """One status row for every check and every value of ``group`` that ``rows`` hold.

    The checks must return ``group`` with their offending rows.  Returns
    ``group``, ``check_id``, ``severity``, ``failures`` and ``status``.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    parts = []
    for c in suite:
        bad = c.failing(rows.where(c.where) if c.where else rows)
        measure = F.sum(c.measure) if c.measure else F.count(F.lit(1))
        found = sizes.alias("s").join(bad.groupBy(group).agg(measure.alias("_bad")).alias("b"), F.col(f"s.{group}").eqNullSafe(F.col(f"b.{group}")), "left")
        failures = F.coalesce("_bad", F.lit(0)).cast("bigint")
        status = F.when(failures > c.warn_above, "warn").otherwise("pass") if c.severity == "warn" else F.lit("pass")
        if c.severity == "error":
            status = F.when(failures > F.col("_rows") * c.error_share + c.error_above, "error").otherwise(status)
        parts.append(found.select(f"s.{group}", F.lit(c.check_id).alias("check_id"), F.lit(c.severity).alias("severity"),
                                  failures.alias("failures"), status.alias("status")))
    return reduce(DataFrame.unionByName, parts)


def check_missed_slots(rows: DataFrame, day_col: str, time_col: str, minutes: int = 10) -> DataFrame:
    """The times of each day's grid, from midnight UTC in steps of ``minutes``, at which no row stands."""
    start = F.unix_seconds(F.col(day_col).cast("timestamp"))
    slots = F.sequence(F.lit(0), F.lit(1440 - minutes), F.lit(minutes))
    grid = rows.select(day_col).distinct().withColumn("_m", F.explode(slots)).select(
        day_col, F.timestamp_seconds(start + F.col("_m") * 60).alias(time_col))
    return grid.join(rows.select(time_col).distinct(), time_col, "left_anti")
