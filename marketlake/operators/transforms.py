"""Reusable table transforms.

Column lists are read from ``df.schema`` at call time, so the transforms
adapt to whatever table they are given.  All of them are single lazy plans;
the only driver-side work is reading catalog metadata (``union_tables_by_pattern``)
or turning two scalars into a row count (``date_spine``).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import slugify
from marketlake.operators.ordered import with_position


def _lower(names: Sequence[str]) -> set[str]:
    return {n.lower() for n in names}


def select_star_except(df: DataFrame, except_: Sequence[str] = (), prefix: str = "",
                       suffix: str = "", relation_alias: str | None = None) -> DataFrame:
    """Every column not in ``except_`` (matched regardless of case), in table
    order, renamed ``prefix + name + suffix``.  Unknown names are ignored."""
    skip = _lower(except_)
    src = df.alias(relation_alias) if relation_alias else df
    cols = [F.col(f"{relation_alias}.`{c}`" if relation_alias else f"`{c}`").alias(f"{prefix}{c}{suffix}")
            for c in df.columns if c.lower() not in skip]
    return src.select(*cols)


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """The empty string becomes NULL in every top-level string column.

    White space is not trimmed, and text inside arrays or structs is left as it is.
    """
    return df.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def unpivot_columns(df: DataFrame, cast_to: str = "string", exclude: Sequence[str] = (),
                    remove: Sequence[str] = (), field_name: str = "field_name",
                    value_name: str = "value") -> DataFrame:
    """Columns to (name, value) rows.

    ``exclude`` columns are kept as identifiers and ``remove`` columns are
    dropped, both matched regardless of case; the other columns are cast to
    ``cast_to`` and become rows.  NULL values are kept as rows.
    """
    keep, drop = _lower(exclude), _lower(remove)
    ids = [c for c in df.columns if c.lower() in keep]
    values = [c for c in df.columns if c.lower() not in keep and c.lower() not in drop]
    if not values:
        raise ValueError("unpivot_columns has no column left to unpivot")
    cast = df.select(*ids, *[F.col(f"`{c}`").cast(cast_to).alias(c) for c in values])
    return cast.unpivot(ids, values, field_name, value_name)


_COMPARE = {
    "=": lambda c, v: c == v, "==": lambda c, v: c == v, "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v, "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v, ">=": lambda c, v: c >= v, "like": lambda c, v: c.like(v),
}


def pivot_conditional(df: DataFrame, group_by: Sequence[str], column: str, values: Sequence,
                      agg: str = "sum", cmp: str = "=", prefix: str = "", suffix: str = "",
                      then_value=1, else_value=0, quote_identifiers: bool = False,
                      distinct: bool = False) -> DataFrame:
    """One conditional aggregate column per value.

    Each column aggregates ``then_value`` where ``column cmp value`` holds and
    ``else_value`` elsewhere (NULL comparisons count as else), so a group
    without matches gets the aggregate of ``else_value`` rather than NULL.
    Unquoted names are slugified; colliding names raise.
    """
    if cmp.lower() not in _COMPARE:
        raise ValueError(f"unsupported comparison {cmp!r}")
    test = _COMPARE[cmp.lower()]
    aggs, names = [], []
    for v in values:
        name = f"{prefix}{v if quote_identifiers else slugify(str(v))}{suffix}"
        if name in names:
            raise ValueError(f"pivot column name {name!r} occurs twice")
        names.append(name)
        cell = F.when(test(F.col(column), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct:
            fn = {"count": F.count_distinct, "sum": F.sum_distinct}.get(agg)
            if fn is None:
                raise ValueError(f"distinct is not supported for {agg!r}")
        else:
            fn = getattr(F, agg)
        aggs.append(fn(cell).alias(name))
    return df.groupBy(*group_by).agg(*aggs)


def _is_scalar(t: T.DataType) -> bool:
    return not isinstance(t, (T.ArrayType, T.MapType, T.StructType))


def deduplicate_rows(df: DataFrame, partition_by: Sequence[str],
                     order_by: Sequence[tuple[str, bool]]) -> DataFrame:
    """One whole row per key: the first under ``order_by`` ((column, ascending) pairs).

    When all orderings share one direction this is a grouped ``max``/``min``
    over a struct led by the ordering columns, an aggregate that combines
    map-side, so a key holding a large share of the rows is never gathered in
    one task.  Ties are broken by the remaining columns, scalars first, so
    the pick is deterministic.  Mixed directions fall back to a ranked window.
    Rows holding NULLs are kept like any other.
    """
    cols = df.columns
    directions = {asc for _, asc in order_by}
    if len(directions) == 1:
        fields = df.schema.fields
        rest = [f.name for f in fields if _is_scalar(f.dataType)] + \
               [f.name for f in fields if not _is_scalar(f.dataType)]
        ordered = [F.col(c).alias(f"_o{i}") for i, (c, _) in enumerate(order_by)]
        packed = F.struct(*ordered, *[F.col(f"`{c}`").alias(f"_v{i}") for i, c in enumerate(rest)])
        pick = F.min(packed) if directions == {True} else F.max(packed)
        out = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(partition_by)]).agg(pick.alias("_r"))
        return out.select(*[F.col(f"_r._v{rest.index(c)}").alias(c) for c in cols])
    from pyspark.sql import Window
    w = Window.partitionBy(*partition_by).orderBy(
        *[F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def top_column_values(df: DataFrame, column: str, max_records: int | None = None,
                      where: str | Column | None = None, ascending: bool = False) -> DataFrame:
    """Distinct values of ``column`` (NULL included) with their row counts,
    most frequent first (ties by value), optionally filtered and limited."""
    src = df.where(where) if where is not None else df
    out = (src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
           .orderBy(F.col("row_count").asc() if ascending else F.col("row_count").desc(),
                    F.col("value").asc_nulls_first()))
    return out.limit(max_records) if max_records is not None else out


def distinct_values(source: DataFrame | None, column: str, largest: str | None = None,
                    default: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Distinct values of ``column`` (NULL included) with their ``position`` from 1.

    Values are in ascending order with NULL last; with ``largest`` those with
    the largest value of that column come first and those without one last.
    ``source`` is None if the table does not exist: the result is then
    ``default`` in the given order, and without a default that is an error.
    """
    if source is None:
        if default is None:
            raise ValueError(f"no table to take the values of {column!r} from, and no default")
        return spark.createDataFrame(list(enumerate(default, 1)), "position int, value string")
    value = F.col(column).alias("value")
    order = [F.col("value").asc_nulls_last()]
    if largest:
        found = source.groupBy(value).agg(F.max(largest).alias("_largest"))
        order.insert(0, F.col("_largest").desc_nulls_last())
    else:
        found = source.select(value).distinct()
    return with_position(found, order).select("position", "value")


def union_tables(relations: Sequence[tuple[str, DataFrame]], column_override: dict | None = None,
                 include: Sequence[str] = (), exclude: Sequence[str] = (),
                 source_column_name: str | None = "source_table", where: str | None = None) -> DataFrame:
    """Stack tables by column name, filling absent columns with NULL.

    Columns are matched regardless of case and keep the first-seen order,
    spelling and type (``column_override`` types win); each input is cast to
    that type before the union.  An optional leading column records each
    row's source.  Giving both ``include`` and ``exclude``, or filtering out
    every column, raises.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    if not relations:
        raise ValueError("union_tables needs at least one relation")
    inc, exc = _lower(include), _lower(exclude)
    overrides = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for _, df in relations:
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc and key not in inc) or key in exc:
                continue
            if key not in types:
                order.append(f.name)
                types[key] = f.dataType
    if not order:
        raise ValueError("no column is left to union")
    parts = []
    for name, df in relations:
        present = {c.lower(): c for c in df.columns}
        src = df.where(where) if where else df
        cols = []
        for c in order:
            t = overrides.get(c.lower(), types[c.lower()])
            t = T._parse_datatype_string(t) if isinstance(t, str) else t
            if c.lower() in present:
                cols.append(F.col(f"`{present[c.lower()]}`").cast(t).alias(c))
            else:
                cols.append(F.lit(None).cast(t).alias(c))
        if source_column_name:
            cols.insert(0, F.lit(name).alias(source_column_name))
        parts.append(src.select(*cols))
    return reduce(DataFrame.union, parts)


def like_to_regex(pattern: str) -> str:
    """SQL LIKE pattern as an anchored regular expression ('%' any run, '_' one)."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def find_tables(spark: SparkSession, schema_pattern: str, table_pattern: str,
                exclude: str = "") -> list[str]:
    """Qualified names of catalog tables whose namespace and name match the
    LIKE patterns, case-insensitively, minus those matching ``exclude``."""
    sp = re.compile(like_to_regex(schema_pattern), re.IGNORECASE)
    tp = re.compile(like_to_regex(table_pattern), re.IGNORECASE)
    ex = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None
    found = []
    for db in spark.catalog.listDatabases():
        if not sp.match(db.name):
            continue
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary or not tp.match(t.name) or (ex and ex.match(t.name)):
                continue
            found.append(f"{db.name}.{t.name}")
    return sorted(found)


def find_tables_by_prefix(spark: SparkSession, namespace: str, prefix: str, exclude: str = "") -> list[str]:
    """Qualified names of the tables in ``namespace`` whose name begins with the
    literal ``prefix``, minus those matching the LIKE pattern ``exclude``; case doesn't matter."""
    ex = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None
    names = [t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary]
    return sorted(f"{namespace}.{n}" for n in names
                  if n.lower().startswith(prefix.lower()) and not (ex and ex.match(n)))


def table_inventory(spark: SparkSession, names: Sequence[str], time_col: str) -> DataFrame:
    """One row per catalog table: lower-case name without namespace, row count, first and last ``time_col``."""
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint, "
                                         "first_extracted_at timestamp, last_extracted_at timestamp")
    return reduce(DataFrame.unionByName, [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count"), F.min(time_col).alias("first_extracted_at"),
                           F.max(time_col).alias("last_extracted_at"))
        .select(F.lit(n.rpartition(".")[2].lower()).alias("table_name"), "*") for n in names])


def union_tables_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str,
                            exclude: str = "", source_column_name: str = "source_table") -> DataFrame:
    """Stack every catalog table matching the patterns, with its qualified name."""
    names = find_tables(spark, schema_pattern, table_pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {schema_pattern!r}.{table_pattern!r}")
    return union_tables([(n, spark.table(n)) for n in names], source_column_name=source_column_name)


def generate_number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Integers 1..upper_bound in column ``generated_number``."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


_MONTHS = {"month": 1, "quarter": 3, "year": 12}
_FIXED = {"day": dt.timedelta(days=1), "week": dt.timedelta(weeks=1), "hour": dt.timedelta(hours=1),
          "minute": dt.timedelta(minutes=1), "second": dt.timedelta(seconds=1)}


def _truncated(datepart: str, at: dt.datetime) -> dt.datetime:
    """Start of the week (Monday), day, hour, minute or second that holds ``at``."""
    if datepart in ("day", "week"):
        day = at.replace(hour=0, minute=0, second=0, microsecond=0)
        return day - dt.timedelta(days=day.weekday()) if datepart == "week" else day
    finer = {"hour": ("minute", "second"), "minute": ("second",), "second": ()}[datepart]
    return at.replace(microsecond=0, **dict.fromkeys(finer, 0))


def periods_between(datepart: str, start: dt.datetime, end: dt.datetime) -> int:
    """Number of period boundaries crossed from start to end (both truncated)."""
    if datepart in _MONTHS:
        length = _MONTHS[datepart]
        return (end.year * 12 + end.month - 1) // length - (start.year * 12 + start.month - 1) // length
    if datepart not in _FIXED:
        raise ValueError(f"unsupported datepart {datepart!r}")
    return int((_truncated(datepart, end) - _truncated(datepart, start)) // _FIXED[datepart])


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """One row per period from ``start_date`` (included) to ``end_date`` (excluded),
    in column ``date_<datepart>``; dates for day and coarser parts."""
    def as_dt(v):
        return dt.datetime(v.year, v.month, v.day) if not isinstance(v, dt.datetime) else v
    start, end = as_dt(start_date), as_dt(end_date)
    n = periods_between(datepart, start, end)
    if n < 1:
        raise ValueError("date_spine needs an end after the start")
    ids = spark.range(n)
    name = f"date_{datepart}"
    if datepart in ("day", "week", "month", "quarter", "year"):
        unit = {"week": "day"}.get(datepart, datepart)
        step = F.col("id") * (7 if datepart == "week" else 1)
        if datepart == "quarter":
            unit, step = "month", F.col("id") * 3
        base = F.lit(start.date())
        value = F.date_add(base, step.cast("int")) if unit == "day" else F.add_months(base, step.cast("int"))
        if unit == "year":
            value = F.add_months(base, (F.col("id") * 12).cast("int"))
        return ids.select(value.alias(name))
    return ids.select(F.timestamp_add(datepart, F.col("id"), F.lit(start)).alias(name))
