"""Incremental refresh: hand-worked two-batch case, reruns, and the set-based
replay against physically applied runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.plans.refresh import (
    Warehouse,
    backfill_late_loads,
    full_refresh,
    incremental_run,
    load_raw,
    replay_incremental_refresh,
)
from marketlake.schemas import RAW
from marketlake.session import new_location, prepare
from marketlake.sources.tables import read_table

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 1, 1, 23, 40, tzinfo=UTC)
T2 = dt.datetime(2024, 1, 1, 23, 50, tzinfo=UTC)
T3 = dt.datetime(2024, 1, 2, 0, 0, tzinfo=UTC)
L1 = dt.datetime(2024, 1, 2, 1, 0, tzinfo=UTC)
L2 = dt.datetime(2024, 1, 2, 2, 0, tzinfo=UTC)


def row(slug, title, vol, v24, liq, cats, outs, ts, loaded):
    return (slug, title, f"https://example.com/{slug}", vol, v24, liq, cats, outs, None, ts, loaded)


BATCH1 = [
    row("a", "A v1", 100.0, 10.0, 50.0, ["politics", "world"], [("Yes", 0.6, 0.01), ("No", 0.4, -0.01)], T1, L1),
    row("a", "A v1", 90.0, 12.0, 55.0, ["politics", "world"], [("Yes", 0.5, 0.02)], T1, L1),
    row("b", "B", 30.0, None, 5.0, None, [("Yes", 0.2, None)], T1, L1),
    row("c", "C", 7.0, 1.0, 2.0, ["world"], [], T1, L1),
]
BATCH2 = [
    row("a", "A v2", 120.0, 20.0, 60.0, ["politics", "world"], [("Yes", 0.7, 0.1), ("No", 0.3, -0.1)], T2, L2),
    row("a", "A v2", 130.0, 25.0, 65.0, ["politics", "world"], [("Yes", 0.8, 0.1)], T3, L2),
    row("b", "B", 999.0, 1.0, 5.0, None, [("Yes", 0.9, 0.0)], T1, L2),
]
def NAIVE(t):
    return t.astimezone(UTC).replace(tzinfo=None)
EXPECTED_INCREMENTAL = {
    ("a", "A v1", "politics, world", "Yes", 0.6, 100.0, 55.0, NAIVE(T1)),
    ("a", "A v1", "politics, world", "No", 0.4, 100.0, 55.0, NAIVE(T1)),
    ("b", "B", "", "Yes", 0.2, 30.0, 5.0, NAIVE(T1)),
    ("a", "A v2", "politics, world", "Yes", 0.7, 120.0, 60.0, NAIVE(T2)),
    ("a", "A v2", "politics, world", "No", 0.3, 120.0, 60.0, NAIVE(T2)),
    ("a", "A v2", "politics, world", "Yes", 0.8, 130.0, 65.0, NAIVE(T3)),
}


def mart_set(df):
    cols = ["market_slug", "market_title", "categories_list", "outcome_title", "probability",
            "total_volume", "liquidity", "data_extracted_at"]
    return {tuple(r) for r in df.select(*cols).collect()}


@pytest.fixture()
def batches(spark):
    return spark.createDataFrame(BATCH1, RAW), spark.createDataFrame(BATCH2, RAW)


def test_two_incremental_runs_match_worked_example(spark, batches):
    b1, b2 = batches
    wh = Warehouse.create(spark, "test-two-runs")
    incremental_run(wh, b1.drop("loaded_at"), "run1", L1)
    incremental_run(wh, b2.drop("loaded_at"), "run2", L2)
    assert mart_set(wh.read("mart")) == EXPECTED_INCREMENTAL
    assert wh.dimension().count() == 3
    assert wh.read("stats_fact").count() == 5
    assert wh.read("outcomes_fact").count() == 6
    # A rerun of a completed run changes nothing.
    incremental_run(wh, b2.drop("loaded_at"), "run2", L2)
    assert wh.raw().count() == 7
    assert mart_set(wh.read("mart")) == EXPECTED_INCREMENTAL
    log = wh.checks_log().where(F.col("run_id") == "run2")
    assert log.where(F.col("status") == "error").count() == 0


def test_replay_matches_worked_example(spark, batches):
    b1, b2 = batches
    out = replay_incremental_refresh(b1.unionByName(b2))
    assert mart_set(out["mart"]) == EXPECTED_INCREMENTAL
    assert out["stats_fact"].count() == 5 and out["outcomes_fact"].count() == 6


def test_full_refresh_applies_latest_attributes(spark, batches):
    b1, b2 = batches
    wh = Warehouse.create(spark, "test-full")
    load_raw(wh, b1.unionByName(b2))
    counts = {r.model: r.rows for r in full_refresh(wh).collect()}
    assert counts == {"staging": 7, "dimension": 3, "stats_fact": 5, "outcomes_fact": 6, "mart": 6}
    mart = mart_set(wh.read("mart"))
    assert all(r[1] == "A v2" for r in mart if r[0] == "a")
    assert ("b", "B", "", "Yes", 0.9, 999.0, 5.0, NAIVE(T1)) in mart
    report = wh.checks_log().collect()
    assert len(report) == 15 and all(r.status == "pass" for r in report)


def test_empty_target_takes_everything(spark, batches):
    b1, _ = batches
    wh = Warehouse.create(spark, "test-empty")
    incremental_run(wh, b1.limit(0).drop("loaded_at"), "empty", L1)
    incremental_run(wh, b1.drop("loaded_at"), "run1", L1)
    assert wh.read("stats_fact").count() == 3


def _window_with_late_run(raw):
    """Load runs around the first run that carries rows older than an earlier run's."""
    runs = (raw.groupBy("loaded_at").agg(F.min("extraction_timestamp").alias("lo"),
                                         F.max("extraction_timestamp").alias("hi"))
            .orderBy("loaded_at").collect())
    best = 0
    seen = None
    for i, r in enumerate(runs):
        if seen is not None and r.lo < seen:
            best = i
            break
        seen = r.hi if seen is None else max(seen, r.hi)
    lo = runs[max(0, best - 6)].loaded_at
    hi = runs[min(len(runs) - 1, best + 2)].loaded_at
    return [r.loaded_at for r in runs if lo <= r.loaded_at <= hi]


def test_replay_equals_sequential_runs(spark, odd_dir):
    raw = read_table(spark, odd_dir, "market_snapshots")
    window = _window_with_late_run(raw)
    assert len(window) >= 3
    subset = raw.where(F.col("loaded_at").isin(window))
    wh = Warehouse.create(spark, "test-replay")
    for i, load in enumerate(window):
        batch = subset.where(F.col("loaded_at") == F.lit(load)).drop("loaded_at")
        incremental_run(wh, batch, f"run{i}", load)
    replay = replay_incremental_refresh(subset)
    assert mart_set(wh.read("mart")) == mart_set(replay["mart"])
    cols = ["market_slug", "total_volume", "volume_last_24h", "liquidity", "data_extracted_at"]
    assert {tuple(r) for r in wh.read("stats_fact").select(*cols).collect()} == \
        {tuple(r) for r in replay["stats_fact"].select(*cols).collect()}


def test_replay_check_log_matches_physical_runs(spark, batches):
    b1, b2 = batches
    out = replay_incremental_refresh(b1.unionByName(b2))
    log = {(r.run, r.check_id): r.failures for r in out["checks"].collect()}
    assert len(log) == 30
    assert all(v == 0 for v in log.values())
    bad = b1.unionByName(b2).withColumn("slug", F.when(F.col("slug") == "c", None).otherwise(F.col("slug")))
    log = {(r.run, r.check_id): r.failures for r in replay_incremental_refresh(bad)["checks"].collect()}
    first, second = sorted({k[0] for k in log})
    assert log[(first, "staging:not_null:market_slug")] == 1
    assert log[(second, "staging:not_null:market_slug")] == 0
    assert log[(first, "dimension:not_null:market_slug")] == 1
    assert log[(second, "dimension:not_null:market_slug")] == 1
    assert log[(first, "stats_fact:not_null:market_slug")] == 1


def test_full_refresh_can_stop_before_the_mart(spark, batches):
    b1, _ = batches
    wh = Warehouse.create(spark, "test-stop")
    load_raw(wh, b1.withColumn("slug", F.lit(None).cast("string")))
    with pytest.raises(RuntimeError):
        full_refresh(wh, on_error="stop")
    assert not wh.has_dimension()
    assert not any(wh.exists(m) for m in ("stats_fact", "outcomes_fact", "mart"))
    status = {r.status: r.n for r in wh.checks_log().groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert status == {"error": 1, "pass": 1, "skipped": 13}


def test_late_loads_are_repaired_once(spark, batches):
    b1, b2 = batches
    raw = b1.unionByName(b2)
    wh = Warehouse.create(spark, "test-backfill")
    incremental_run(wh, b1.drop("loaded_at"), "run1", L1)
    incremental_run(wh, b2.drop("loaded_at"), "run2", L2)
    assert [tuple(r)[1:] for r in backfill_late_loads(wh, raw).collect()] == [(0, 1)]
    assert ("b", "B", "", "Yes", 0.9, 999.0, 5.0, NAIVE(T1)) in mart_set(wh.read("mart"))
    assert wh.read("mart").count() == 6
    assert backfill_late_loads(wh, raw).count() == 0


def test_rows_are_stored_by_day_without_sorting_them_first(spark):
    """A sort of whole raw rows spills; a task that meets a few days can keep a file open for each."""
    prepare(spark)
    spark.sql(f"CREATE TABLE by_day (slug string, day date) USING parquet PARTITIONED BY (day) LOCATION '{new_location(spark, 'by-day')}'")
    plan = spark.sql("EXPLAIN INSERT INTO by_day SELECT CAST(id AS string), date_add(DATE'2025-03-03', CAST(id % 14 AS int)) FROM range(99)").first()[0]
    spark.sql("DROP TABLE by_day")
    assert "WriteFiles" in plan and "Sort" not in plan
