"""Every check on a small passing input and a small failing input, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import checks as Q

D = dt.date
TS = dt.datetime


def n(df):
    return df.count()


def test_not_null_and_unique(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), ("a",), (None,)], "k string")
    assert n(Q.check_not_null(df, "k")) == 2
    assert [tuple(r) for r in Q.check_unique(df, "k").collect()] == [("a", 2)]
    assert n(Q.check_unique(df.where("k <> 'a'"), "k")) == 0


def test_unique_combination_groups_nulls(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), "p", 1), (D(2024, 1, 1), "q", 2), (D(2024, 2, 1), "p", 3),
                                (None, None, 4), (None, None, 5)], "month date, product string, revenue long")
    assert [tuple(r) for r in Q.check_unique_combination(df, ["month", "product"]).collect()] == [(None, None)]
    assert n(Q.check_unique_combination(df.where("month IS NOT NULL"), ["month", "product"])) == 0


def test_accepted_and_not_accepted_values(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("B",)], "v string")
    assert sorted(tuple(r) for r in Q.check_accepted_values(df, "v", ["a", "b"]).collect()) == [("B", 1)]
    assert n(Q.check_accepted_values(df, "v", ["a", "b", "B"])) == 0
    assert [r[0] for r in Q.check_not_accepted_values(df, "v", ["b", "z"]).collect()] == ["b"]
    assert n(Q.check_not_accepted_values(df, "v", ["z"])) == 0


def test_accepted_range_bounds_and_nulls(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,), (1.5,), (-0.1,)], "p double")
    assert sorted(r.p for r in Q.check_accepted_range(df, "p", 0, 1).collect()) == [-0.1, 1.5]
    assert n(Q.check_accepted_range(df, "p", 0, 1, inclusive=False)) == 4
    assert n(Q.check_accepted_range(df, "p")) == 0
    assert n(Q.check_accepted_range(df, "p", max_value=F.lit(2.0))) == 0


def test_expression_unknown_passes(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.2, 0.7), (None, 1.0)], "a double, b double")
    assert n(Q.check_expression(df, "a + b = 1")) == 1
    assert n(Q.check_expression(df, "> 0", column="a")) == 0


def test_not_empty_string_unicode_space(spark):
    # Made-up values: blank variants, including a no-break and an ideographic space.
    df = spark.createDataFrame([("",), ("  ",), ("\t\n",), (" 　",), ("x",), (None,), (" x ",)], "s string")
    assert n(Q.check_not_empty_string(df, "s")) == 4
    assert n(Q.check_not_empty_string(df, "s", trim_whitespace=False)) == 1


def test_at_least_one_not_constant_and_proportion(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 5), (2, 5), (3, 1), (3, 2), (None, None)],
                               "g long, v long")
    assert sorted([tuple(r) for r in Q.check_at_least_one(df, "v", ["g"]).collect()], key=str) == [(1, 0), (None, 0)]
    assert [tuple(r) for r in Q.check_not_constant(df, "v", ["g"]).collect()] == [(2, 1)]
    assert n(Q.check_at_least_one(df, "v")) == 0
    assert n(Q.check_at_least_one(df.where("v IS NULL"), "v")) == 1
    assert n(Q.check_not_constant(df.where("v IS NULL"), "v")) == 0
    half = spark.createDataFrame([(i if i < 5 else None,) for i in range(10)], "v long")
    assert n(Q.check_not_null_proportion(half, "v", 0.5)) == 0
    assert n(Q.check_not_null_proportion(half, "v", 0.51)) == 1


def test_recency(spark):
    as_of = TS(2025, 3, 17, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("a", TS(2025, 3, 16, 1, tzinfo=dt.timezone.utc)),
                                ("b", TS(2025, 3, 15, 23, tzinfo=dt.timezone.utc)),
                                ("c", None)], "g string, t timestamp")
    got = Q.check_recency(df, "t", "day", 1, as_of, ["g"]).collect()
    assert [r.g for r in got] == ["b"]
    assert n(Q.check_recency(df, "t", "day", 1, as_of, ["g"], ignore_time_component=True)) == 1


def test_sequential_values(spark):
    df = spark.createDataFrame([(1, 2), (1, 4), (1, 6), (1, 10), (1, 10), (2, 1), (2, 3)], "g long, v long")
    bad = Q.check_sequential_values(df, "v", 2, group_by=["g"]).collect()
    assert sorted((r.g, r.v, r.previous_v) for r in bad) == [(1, 10, 6), (1, 10, 10)]
    ts = spark.createDataFrame([(TS(2024, 1, 1, h),) for h in (0, 1, 2, 4)], "t timestamp")
    assert n(Q.check_sequential_values(ts, "t", 1, "hour")) == 1


def test_exclusive_ranges(spark):
    rows = [(1, D(2024, 1, 1), D(2024, 1, 5)), (1, D(2024, 1, 5), D(2024, 1, 5)), (1, D(2024, 1, 5), D(2024, 1, 9)),
            (2, D(2024, 1, 1), D(2024, 1, 5)), (2, D(2024, 1, 4), D(2024, 1, 9)),
            (3, D(2024, 1, 9), D(2024, 1, 1)), (4, D(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "id long, lo date, hi date")
    allowed = {r.id for r in Q.check_exclusive_ranges(df, "lo", "hi", ["id"], "allowed", True).collect()}
    assert allowed == {2, 3, 4}
    strict = {(r.id, r.lo) for r in Q.check_exclusive_ranges(df, "lo", "hi", ["id"], "allowed", False).collect()}
    assert (1, D(2024, 1, 5)) in strict
    required = {r.id for r in Q.check_exclusive_ranges(df, "lo", "hi", ["id"], "required", True).collect()}
    assert 1 in required
    with pytest.raises(ValueError):
        Q.check_exclusive_ranges(df, "lo", "hi", ["id"], "sometimes")


def test_relationships(spark):
    child = spark.createDataFrame([(1, "x"), (2, "y"), (3, None), (4, "z")], "id long, k string")
    parent = spark.createDataFrame([("x",), ("y",), ("z",), (None,)], "k string")
    assert n(Q.check_relationships(child, "k", parent, "k")) == 0
    assert [r.id for r in Q.check_relationships(child, "k", parent, "k", to_condition="k <> 'z'").collect()] == [4]
    assert n(Q.check_relationships(child, "k", parent, "k", "id < 4", "k <> 'z'")) == 0


def test_equal_rowcount_and_fewer_rows(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "g long")
    b = spark.createDataFrame([(1,), (3,), (3,), (3,)], "g long")
    eq = {r.g: (r.first_rows, r.second_rows, r.diff_count) for r in Q.check_equal_rowcount(a, b, ["g"]).collect()}
    assert eq == {1: (2, 1, 1), 2: (1, None, 0), 3: (None, 3, 0)}
    strict = {r.g: r.diff_count for r in Q.check_equal_rowcount(a, b, ["g"], strict=True).collect()}
    assert strict == {1: 1, 2: 1, 3: 3}
    assert Q.check_equal_rowcount(a, a).first().diff_count == 0
    assert Q.check_fewer_rows(a, b).first().row_count_delta == 0
    assert Q.check_fewer_rows(b, a).first().row_count_delta == 1
    assert Q.check_fewer_rows(a, a).first().row_count_delta == 1


def test_table_equality_is_a_set_difference(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id long, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "id long, v string")
    got = {tuple(r) for r in Q.check_table_equality(a, b).collect()}
    assert got == {("b_minus_a", 3, "z")}
    assert n(Q.check_table_equality(a, b, ["v"])) == 1


def test_cardinality_equality(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x long")
    b = spark.createDataFrame([(1,), (2,), (2,), (None,)], "y long")
    got = sorted((r.value, r.num_rows) for r in Q.check_cardinality_equality(a, "x", b, "y").collect())
    assert got == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert n(Q.check_cardinality_equality(a, "x", a, "x")) == 0


def test_quality_report_counts_and_status(spark):
    staged = spark.createDataFrame([("a", TS(2024, 1, 1)), (None, TS(2024, 1, 1))],
                                   "market_slug string, data_extracted_at timestamp")
    dim = spark.createDataFrame([("a",), ("a",)], "market_slug string")
    checks = [c for c in Q.PROJECT_CHECKS if c[0] in ("staging", "dimension")]
    rows = {r.check_id: (r.failures, r.status) for r in
            Q.quality_report({"staging": staged, "dimension": dim}, checks).collect()}
    assert rows == {"staging:not_null:market_slug": (1, "error"),
                    "staging:not_null:data_extracted_at": (0, "pass"),
                    "dimension:unique:market_slug": (1, "error"),
                    "dimension:not_null:market_slug": (0, "pass")}


def test_quality_report_thresholds(spark):
    staged = spark.createDataFrame([(None, TS(2024, 1, 1))] * 3 + [("a", TS(2024, 1, 1))],
                                   "market_slug string, data_extracted_at timestamp")
    checks = [c for c in Q.PROJECT_CHECKS if c[0] == "staging"]
    cid = "staging:not_null:market_slug"
    def status(**kw):
        return {r.check_id: r.status for r in Q.quality_report({"staging": staged}, checks, **kw).collect()}[cid]
    assert status() == "error"
    assert status(thresholds={cid: ("> 0", "> 5")}) == "warn"
    assert status(thresholds={cid: ("> 3", "> 5")}) == "pass"
    assert status(severity={cid: "warn"}) == "warn"
    assert status(where={"staging": "market_slug IS NOT NULL"}) == "pass"


def test_ungrouped_ordered_checks_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.choice(range(0, 400, 2)) for _ in range(300)] + [None, None, 1000]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = sorted((r.v, r.previous_v) for r in Q.check_sequential_values(df, "v", 2).collect())
    ordered = sorted(v for v in values if v is not None)
    nulls = [v for v in values if v is None]
    seq = nulls + ordered
    want = sorted((b, a) for a, b in zip(seq, seq[1:]) if a is not None and b != a + 2)
    assert got == want
    spans = [(rnd.randint(0, 100), rnd.randint(0, 100)) for _ in range(200)]
    rdf = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(spans)], "id long, lo long, hi long")
    got = {r.id for r in Q.check_exclusive_ranges(rdf, "lo", "hi", [], "allowed", True, keep=["id"]).collect()}
    rows = sorted((lo, hi, i) for i, (lo, hi) in enumerate(spans))
    want = set()
    for k, (lo, hi, i) in enumerate(rows):
        last = k == len(rows) - 1
        if not lo <= hi or (not last and not hi <= rows[k + 1][0]):
            want.add(i)
    assert got == want
