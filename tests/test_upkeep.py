"""Upkeep of stored history: nothing is lost, repeated or shown halfway."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from marketlake.operators import markets as M
from marketlake.plans import upkeep as U
from marketlake.plans.models import OUTCOMES_FACT_SQL
from marketlake.plans.refresh import Warehouse
from marketlake.session import new_location
from marketlake.sources.tables import read_table
from tests.oracle import assert_same, assert_same_rows, duck, duck_rows, spark_rows


def test_merged_days_keep_their_rows(spark, odd_dir):
    rows = U.compact_raw_history(spark, odd_dir).collect()
    assert_same_rows([tuple(r[:3]) for r in rows], duck_rows(odd_dir, U.MERGED_DAYS_SQL))
    latest = max(r.day for r in rows)
    for r in rows:
        assert r.files_before >= r.loads and r.files_after == (r.files_before if r.day == latest else 1)


def test_merging_is_safe_beside_readers_and_after_a_failure(spark, sf_small):
    raw = read_table(spark, sf_small, "market_snapshots").where("extraction_timestamp < '2025-03-05' and hour(loaded_at) < 8")
    table = U.raw_table(spark, new_location(spark, "test-raw"))
    U.append_loads(table, raw)
    early = table.read()
    wanted = sorted(map(repr, raw.collect()))
    table.write(raw.limit(5).selectExpr("*", "date'2025-03-03' AS extracted_date"), "merged")  # a run that never got to publish
    assert U.merge_closed_days(table)
    assert sorted(map(repr, early.collect())) == wanted  # planned before the merge, read after it
    assert table.clear_replaced() > 0
    assert sorted(map(repr, table.read().collect())) == wanted
    before = table.entries()
    assert U.merge_closed_days(table) == [] and table.entries() == before
    late = raw.orderBy("extraction_timestamp").limit(3)
    U.append_loads(table, late)  # a late load makes a closed day small again
    assert U.merge_closed_days(table) and table.read().count() == len(wanted) + 3
    other = U.raw_table(spark, table.root)
    assert other.clear_replaced() == 0 and other.read().count() == len(wanted) + 3


def test_tasks_move_their_own_files_into_place(spark, monkeypatch):
    """Thousands of load files would otherwise be moved one by one after the last task."""
    options, option = {}, DataFrameWriter.option
    monkeypatch.setattr(DataFrameWriter, "option", lambda self, key, value: options.update({key: value}) or option(self, key, value))
    table = U.raw_table(spark, new_location(spark, "test-raw"))
    times = [dt.datetime(2025, 3, day, 12) for day in (3, 4)]
    raw = spark.createDataFrame([("m", at, loaded) for at in times for loaded in times], "slug string, extraction_timestamp timestamp, loaded_at timestamp")
    U.append_loads(table, raw.select(*[c if c in raw.columns else F.lit(None).cast(U.RAW[c].dataType).alias(c) for c in U.RAW.names]))
    assert options["mapreduce.fileoutputcommitter.algorithm.version"] == "2"
    entries = table.entries()
    assert len(entries) == 4 and {e.files for e in entries} == {1} and table.read().count() == 4
    for e in entries:
        folder = Path(e.folder.removeprefix("file:"))
        assert e.bytes == sum(f.stat().st_size for f in folder.glob("*.parquet")) and f"={e.day}/" in e.folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rolled_back_markets(spark, sf_small, odd_dir, folder):
    data_dir = odd_dir if folder == "odd" else sf_small
    assert_same(U.roll_back_loads(spark, data_dir), data_dir, U.ROLLED_BACK_MARKETS_SQL)


def test_roll_back_leaves_tables_as_if_the_loads_had_never_come(spark, sf_small, monkeypatch):
    raw, since = read_table(spark, sf_small, "market_snapshots"), U.BAD_LOADS_SINCE
    wh, kept = Warehouse.create(spark, "test-rollback"), raw.where(raw.loaded_at < since)
    table = U.raw_table(spark, wh.path("history"))
    U.append_loads(table, raw, apart=False)
    U.build_models(wh, M.stage_markets(raw))

    def broken(*_):
        raise RuntimeError("broke off")

    with monkeypatch.context() as m:
        m.setattr(U, "remove_loads_since", broken)
        with pytest.raises(RuntimeError):
            U.roll_back_loads_since(table, wh, since)
    assert U.roll_back_loads_since(table, wh, since).count() > 0
    assert sorted(map(repr, table.read().collect())) == sorted(map(repr, kept.collect()))
    staged = M.stage_markets(kept)
    assert_same_rows(spark_rows(wh.read("mart")), spark_rows(M.market_performance(kept)))
    assert_same_rows(spark_rows(wh.dimension()), spark_rows(M.market_dimension(staged)))
    assert_same_rows(spark_rows(wh.read("stats_fact")), spark_rows(M.market_stats_fact(staged)))
    assert U.roll_back_loads_since(table, wh, since).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audited_days(spark, sf_small, odd_dir, folder):
    data_dir = odd_dir if folder == "odd" else sf_small
    assert_same(U.audited_mart_publish(spark, data_dir), data_dir, U.AUDITED_DAYS_SQL)


def test_a_failed_day_keeps_what_was_published(spark):
    """Two made-up days; on the second run one of them has an impossible probability."""
    table = U.PublishedTable(spark, new_location(spark, "test-mart"), U.MART)
    log = new_location(spark, "test-audit")

    def publish(first, second):
        rows = [("m", "t", "", "Yes", p, 1.0, 1.0, dt.datetime(2025, 3, day)) for day, p in ((3, first), (4, second))]
        return U.publish_checked_days(table, spark.createDataFrame(rows, U.MART), U.MART_AUDIT, log)

    publish(0.1, 0.2)
    assert {r.status for r in publish(0.3, 4.0).collect()} == {"pass", "warn", "error"}
    assert sorted(r.probability for r in table.read().collect()) == [0.2, 0.3]
    assert spark.read.parquet(log).count() == 16


def test_ranges_from_stored_summaries(spark, sf_small):
    raw = read_table(spark, sf_small, "market_snapshots")
    con = duck(sf_small)
    con.execute(f"CREATE TABLE o AS SELECT CAST(timezone('UTC', data_extracted_at) AS DATE) AS day, probability AS p FROM ({OUTCOMES_FACT_SQL}) WHERE probability IS NOT NULL")
    found = U.date_range_summary(spark, sf_small).collect()
    days = sorted({r.first_day for r in found})
    assert len(found) == len(days) * (len(days) + 1) // 2
    for r in found:
        rows, markets = con.execute("""SELECT count(*), count(DISTINCT slug) FROM market_snapshots
            WHERE CAST(timezone('UTC', extraction_timestamp) AS DATE) BETWEEN ? AND ?""", [r.first_day, r.last_day]).fetchone()
        values = [x[0] for x in con.execute("SELECT p FROM o WHERE day BETWEEN ? AND ?", [r.first_day, r.last_day]).fetchall()]
        assert (r.row_count, r.probability_count) == (rows, len(values)) and abs(r.markets_estimate - markets) <= 0.05 * markets
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values and sum(x < v for x in values) < (q + 0.01) * len(values)
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
    table = U.PublishedTable(spark, new_location(spark, "test-summaries"), U.DAILY_SUMMARY)
    U.summarize_days(table, raw)
    before = {e.day: e.folder for e in table.entries()}
    U.summarize_days(table, raw.where("date(extraction_timestamp) = '2025-03-05'"))
    after = {e.day: e.folder for e in table.entries()}
    assert [d for d in before if before[d] != after[d]] == [dt.date(2025, 3, 5)] and len(after) == len(before)
