import datetime as dt

import pytest

from marketlake.plans import pipeline as J
from marketlake.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (J.stamp_snapshot_time, J.FILE_STAMPS_SQL),
    (J.ingest_landed_payloads, J.INGESTED_ROWS_SQL),
    (J.write_lake_partitioned, J.LAKE_ROWS_SQL),
    (J.lake_vs_raw_rowcount, J.LAKE_RAW_RECONCILIATION_SQL),
    (J.materialize_view, J.VIEW_AFTER_APPEND_SQL),
    (J.full_refresh_models, J.MODEL_ROW_COUNTS_SQL),
    (J.scheduled_run, J.SCHEDULED_RUN_SQL),
    (J.load_csv_typed, J.CATEGORY_SECTORS_SQL),
    (J.incremental_refresh, J.INCREMENTAL_MART_SQL),
    (J.quality_report, J.CHECK_STATUS_SQL),
    (J.check_table_equality, J.INCREMENTAL_VS_FULL_SQL),
    (J.gated_model_build, J.GATED_BUILD_SQL),
    (J.late_snapshot_backfill, J.LATE_CHANGES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_pipeline_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


ODD = CASES[:3] + [c for c in CASES if c[0].__name__ in
                   ("incremental_refresh", "quality_report", "check_table_equality", "gated_model_build",
                    "late_snapshot_backfill")]


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_pipeline_on_odd_payloads(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_load_raw_history_keeps_old_rows_and_appends(spark, sf_small):
    out = J.load_raw_history(spark, sf_small)
    cols = [c for c in out.columns if c != "loaded_at"]
    want_sql = f"""
        SELECT slug, title, url, volume, volume_24h, liquidity, categories, outcomes, end_date,
               extraction_timestamp FROM market_snapshots
        UNION ALL SELECT slug, title, url, volume, volume_24h, liquidity, categories, outcomes,
               end_date, extraction_timestamp FROM ({J.INGESTED_ROWS_SQL})"""
    assert_same(out.select(*cols), sf_small, want_sql)
    loads = out.join(read_table(spark, sf_small, "market_snapshots"), "loaded_at", "left_anti")
    assert loads.select("loaded_at").distinct().count() == 1


def test_csv_bad_value_fails(spark):
    from marketlake.sources.csvfiles import CATEGORY_SECTORS, parse_csv_content
    # Made-up file for the test: a non-numeric display order.
    files = spark.createDataFrame([("category,sector,display_order,is_featured\nx,X,first,true\n",)], "content string")
    with pytest.raises(Exception):
        parse_csv_content(files, CATEGORY_SECTORS).collect()


def test_csv_keeps_padding_quotes_and_repeats(spark, sf_small):
    rows = J.load_csv_typed(spark, sf_small).collect()
    cats = [r.category for r in rows]
    assert " Sports " in cats and cats.count("crypto") == 2
    assert any(r.sector == "Science, Tech" for r in rows)
    weather = [r for r in rows if r.category == "weather"][0]
    assert weather.sector is None and weather.is_featured is None


def test_run_lock_is_exclusive(spark, tmp_path):
    from marketlake.sources.tables import RunLock
    path = str(tmp_path / "run.lock")
    with RunLock(spark, path):
        with pytest.raises(RuntimeError):
            with RunLock(spark, path):
                pass
    with RunLock(spark, path):
        pass


def test_retry_runs_a_failed_step_again():
    from marketlake.plans.refresh import with_retry
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise OSError("transient")
        return "done"
    assert with_retry(flaky, retries=1, delay_seconds=0) == "done" and len(calls) == 2
    with pytest.raises(OSError):
        with_retry(lambda: (_ for _ in ()).throw(OSError("always")), retries=1, delay_seconds=0)
