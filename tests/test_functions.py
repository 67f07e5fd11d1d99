"""Column functions on small hand-built rows, odd values included."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.operators import transforms as X


def test_url_host(spark):
    cases = {
        "ftp.maps.test:21/tiles": "ftp.maps.test:21",
        "https://[::1]/status": "[::1]",
        "http://": "",
        "https://one.test?next=https://two.test/": "one.test",
        "tickets": "tickets",
    }
    df = spark.createDataFrame([(u,) for u in cases] + [(None,)], "url string")
    got = {r.url: r.h for r in df.select("url", C.url_host("url").alias("h")).collect()}
    assert got == cases | {None: None}


def test_url_path(spark):
    cases = {
        "https://one.test/": "",
        "https://one.test/a//b/?c=/d/": "a//b/",
        "one.test/a b/%2F": "a b/%2F",
        "http://one.test/x#y": "x#y",
    }
    df = spark.createDataFrame([(u,) for u in cases] + [(None,)], "url string")
    got = {r.url: r.p for r in df.select("url", C.url_path("url").alias("p")).collect()}
    assert got == cases | {None: None}


def test_url_parameter(spark):
    cases = {
        "https://one.test/?page=3&page=4": "3",
        "https://one.test/?PAGE=3": None,
        "https://one.test/list?size=9&page=": None,
        "page=7": "7",
        "https://one.test/?page=a=b&z": "a=b",
    }
    df = spark.createDataFrame([(u,) for u in cases] + [(None,)], "url string")
    got = {r.url: r.v for r in df.select("url", C.url_parameter("url", "page").alias("v")).collect()}
    assert got == {u: v for u, v in cases.items()} | {None: None}


def test_surrogate_key_covers_every_field_in_order(spark):
    df = spark.createDataFrame([("will-it-rain-7", "Yes", 12), ("will-it-rain-7", None, 12), (None, "", -3)],
                               "market string, outcome string, pages int")
    keys = [r.k for r in df.select(C.surrogate_key(["market", "outcome", "pages"], "?").alias("k")).collect()]
    joined = ["will-it-rain-7-Yes-12", "will-it-rain-7-?-12", "?---3"]
    assert keys == [hashlib.md5(text.encode()).hexdigest() for text in joined]
    # The separator isn't escaped, so moving it from one field to the next changes nothing.
    moved = spark.createDataFrame([("rain", "7-Yes"), ("rain-7", "Yes")], "market string, outcome string")
    assert moved.select(C.surrogate_key(["market", "outcome"]).alias("k")).distinct().count() == 1
    swapped = df.limit(1).select(C.surrogate_key(["outcome", "market", "pages"], "?").alias("k")).first().k
    assert swapped == hashlib.md5(b"Yes-will-it-rain-7-12").hexdigest()


def test_null_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, 2, 3), (None, 2, None), (None, None, None)], "a long, b long, c long")
    got = df.select(C.null_safe_total(["a", "b", "c"]).alias("t"),
                    C.null_safe_difference(["a", "b", "c"]).alias("d")).collect()
    assert [(r.t, r.d) for r in got] == [(6, -4), (2, -2), (0, 0)]


def test_zero_safe_ratio(spark):
    df = spark.createDataFrame([(6.0, 3.0), (1.0, 0.0), (None, 2.0), (2.0, None), (-0.0, 5.0)],
                               "n double, d double")
    got = [r.r for r in df.select(C.zero_safe_ratio("n", "d").alias("r")).collect()]
    assert got[:4] == [2.0, None, None, None] and got[4] == 0.0


def test_width_bucket_edges(spark):
    # Ten buckets of width 0.5 from -2: the lower edge belongs to a bucket, the upper one to the next.
    cases = {-2.01: 0, -2.0: 1, -1.5: 2, -0.25: 4, 0.0: 5, 2.75: 10, 3.0: 11, 1e9: 11, None: None}
    df = spark.createDataFrame([(v,) for v in cases], "v double")
    assert {r.v: r.b for r in df.select("v", C.width_bucket("v", -2.0, 3.0, 10).alias("b")).collect()} == cases
    with pytest.raises(ValueError):
        C.width_bucket("v", 1.0, 1.0, 4)


def test_great_circle_distance(spark):
    # A quarter of the way round the equator, and from pole to pole, as shares of the same circle.
    df = spark.createDataFrame([(0.0, 10.0, 0.0, 100.0), (90.0, 0.0, -90.0, 33.0), (12.5, 7.0, 12.5, 7.0)],
                               "a double, b double, c double, d double")
    quarter, half, none = df.select(C.great_circle_distance("a", "b", "c", "d", "km").alias("km"),
                                    C.great_circle_distance("a", "b", "c", "d", "mi").alias("mi")).collect()
    assert math.isclose(half.km, 2 * quarter.km) and math.isclose(quarter.km, 10_007, rel_tol=2e-3)
    assert none.km == 0 and math.isclose(quarter.km / quarter.mi, 1.609, rel_tol=1e-3)
    with pytest.raises(ValueError):
        C.great_circle_distance("a", "b", "c", "d", "nm")


def test_flatten_and_normalize_categories(spark):
    df = spark.createDataFrame([(["politics", "world"],), (None,), ([],), (["a", None, "a"],)],
                               "categories array<string>")
    got = df.select(C.flatten_categories().alias("f"), C.normalize_categories().alias("n")).collect()
    assert [r.f for r in got] == ["politics, world", "", "", "a, a"]
    assert [r.n for r in got] == [["politics", "world"], [], [], ["a", None, "a"]]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2025, 3, 3, 23, 50, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(C.utc_date("t").alias("d")).first().d == dt.date(2025, 3, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_slugify():
    assert C.slugify("Yes") == "yes"
    assert C.slugify("red - blue  car") == "red_blue_car"
    assert C.slugify("2nd place!") == "_2nd_place"
    assert C.slugify("it's") == "its"


def test_pivot_of_outcome_titles(spark):
    rows = [("cup", "Draw", 0.25), ("cup", "Home team", 0.5), ("cup", "Draw", 0.125), ("vote", "Don't know", 0.75), ("vote", None, 1.0)]
    df = spark.createDataFrame(rows, "market string, outcome string, probability double")
    out = X.pivot_conditional(df, ["market"], "outcome", ["Draw", "Home team", "Don't know"])
    assert out.columns == ["market", "draw", "home_team", "dont_know"]
    assert {tuple(r) for r in out.collect()} == {("cup", 2, 1, 0), ("vote", 0, 0, 1)}
    with pytest.raises(ValueError):  # both would be called home_team
        X.pivot_conditional(df, ["market"], "outcome", ["Home team", "home-team"])


def test_date_spine_runs_from_start_up_to_the_end(spark):
    days = [r.date_day for r in X.date_spine(spark, "day", dt.date(2025, 2, 27), dt.date(2025, 3, 2)).collect()]
    assert days == [dt.date(2025, 2, 27), dt.date(2025, 2, 28), dt.date(2025, 3, 1)]
    # Months are counted from the start, so a missing 30 February becomes the month's last day.
    months = [r.date_month for r in X.date_spine(spark, "month", dt.date(2025, 1, 30), dt.date(2025, 4, 2)).collect()]
    assert months == [dt.date(2025, 1, 30), dt.date(2025, 2, 28), dt.date(2025, 3, 30)]
    for end in (dt.date(2025, 2, 27), dt.date(2025, 2, 26)):
        with pytest.raises(ValueError):
            X.date_spine(spark, "day", dt.date(2025, 2, 27), end)


@pytest.mark.parametrize("part, start, end, periods", [
    ("hour", dt.datetime(2024, 5, 1, 23, 50), dt.datetime(2024, 5, 2, 0, 10), 1),
    ("day", dt.datetime(2024, 5, 1, 23, 50), dt.datetime(2024, 5, 3, 0, 10), 2),
    ("week", dt.datetime(2024, 5, 5), dt.datetime(2024, 5, 6), 1),  # Sunday to Monday
    ("month", dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 1), 1),
    ("quarter", dt.datetime(2024, 3, 31), dt.datetime(2024, 4, 1), 1),
])
def test_date_spine_counts_the_borders_between(spark, part, start, end, periods):
    assert X.date_spine(spark, part, start, end).count() == periods


def test_generate_number_series(spark):
    assert [r[0] for r in X.generate_number_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        X.generate_number_series(spark, 0)


def test_union_of_two_feeds_with_different_columns(spark):
    stats = spark.createDataFrame([("cup", 1200, None), ("vote", 5, 0.5)], "slug string, volume long, spread double")
    notes = spark.createDataFrame([("70", "cup", True)], "Volume string, SLUG string, checked boolean")
    out = X.union_tables([("stats", stats), ("notes", notes)])
    assert out.columns == ["source_table", "slug", "volume", "spread", "checked"]
    # The first table decides on the type of a column that both have.
    assert {tuple(r) for r in out.collect()} == {("stats", "cup", 1200, None, None), ("stats", "vote", 5, 0.5, None), ("notes", "cup", 70, None, True)}
    for wrong in ({"include": ["slug"], "exclude": ["volume"]}, {"exclude": ["slug", "volume", "spread"]}):
        with pytest.raises(ValueError):
            X.union_tables([("stats", stats)], **wrong)


def test_unpivot_keeps_nulls_and_booleans(spark):
    df = spark.createDataFrame([(1, "a", True), (2, None, False)], "id long, segment string, flag boolean")
    out = X.unpivot_columns(df, exclude=["ID"])
    got = sorted((r.id, r.field_name, r.value) for r in out.collect())
    assert got == [(1, "flag", "true"), (1, "segment", "a"), (2, "flag", "false"), (2, "segment", None)]


def test_deduplicate_takes_the_best_row_whole(spark):
    rows = [("cup", "Cup final", 10.0), ("cup", None, 90.0), ("vote", "Vote", None), ("vote", "Vote?", 1.0), (None, "No name", 3.0), (None, "Nameless", 2.0)]
    df = spark.createDataFrame(rows, "slug string, title string, volume double")
    most = X.deduplicate_rows(df, ["slug"], [("volume", False)])
    assert {tuple(r) for r in most.collect()} == {("cup", None, 90.0), ("vote", "Vote?", 1.0), (None, "No name", 3.0)}
    assert X.deduplicate_rows(df, ["slug"], [("volume", False), ("title", True)]).count() == 3


def test_top_column_values_order_and_limit(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,), (None,)], "v string")
    assert [tuple(r) for r in X.top_column_values(df, "v").collect()] == [(None, 3), ("b", 2), ("a", 1)]
    assert X.top_column_values(df, "v", max_records=1).count() == 1
    assert [r.value for r in X.top_column_values(df, "v", where=F.col("v").isNotNull()).collect()] == ["b", "a"]


def test_like_patterns():
    import re
    assert re.match(X.like_to_regex("markets_202503%"), "markets_20250301")
    assert not re.match(X.like_to_regex("markets_202503%"), "markets-20250401")
    assert re.match(X.like_to_regex("a_c"), "abc") and not re.match(X.like_to_regex("a_c"), "abbc")


def test_union_of_catalog_tables_by_name_pattern(spark, tmp_path):
    # A made-up catalog: volumes per market, a table for each feed page, in two regions.
    tables = {"north_feed.page_001": ("cup", 4.0), "north_feed.page_002": ("vote", 6.0), "north_feed.pages": ("all", 10.0), "south_feed.page_001": ("rain", 1.0)}
    for name, row in tables.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
        path = str(tmp_path / name)
        spark.createDataFrame([row], "slug string, volume double").write.parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    assert X.find_tables(spark, "north%", "page_00_") == ["north_feed.page_001", "north_feed.page_002"]
    out = X.union_tables_by_pattern(spark, "%_FEED", "Page_0%", exclude="page_002")
    assert {tuple(r) for r in out.collect()} == {("north_feed.page_001", "cup", 4.0), ("south_feed.page_001", "rain", 1.0)}
    with pytest.raises(ValueError):
        X.union_tables_by_pattern(spark, "west%", "%")
