"""Physical plan properties: pruning, pushdown, group limits, no Python evaluation."""

import datetime as dt

import pytest

from marketlake.plans import checks, enrich, models, reports, transforms
from marketlake.plans.refresh import Warehouse, load_raw
from marketlake.sources.tables import high_water_mark_filter, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def full_plan(df) -> str:
    return df._jdf.queryExecution().toString()


LAZY_JOBS = [
    models.stage_markets, models.explode_outcomes, models.join_market_dimension, models.join_snapshot_stats,
    checks.check_accepted_values, checks.check_sequential_values, checks.check_exclusive_ranges,
    transforms.deduplicate_rows, transforms.pivot_conditional, transforms.unpivot_columns,
    enrich.add_surrogate_key, enrich.add_url_parameter, enrich.equi_width_histogram,
    reports.volume_by_category, reports.top_markets_by_volume, reports.market_title_history,
    reports.daily_volume_change, reports.approx_probability_quantiles,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, sf_small, job):
    text = full_plan(job(spark, sf_small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = full_plan(checks.check_unique(spark, sf_small))
    assert "ReadSchema: struct<slug:string>" in text


def test_mark_filter_prunes_partitions_and_pushes_down(spark, sf_small):
    wh = Warehouse.create(spark, "plan-mark")
    load_raw(wh, read_table(spark, sf_small, "market_snapshots"))
    mark = dt.datetime(2025, 3, 15, 12, tzinfo=dt.timezone.utc)
    out = high_water_mark_filter(wh.staged_with_day(), mark)
    text = full_plan(out)
    assert "PartitionFilters: [isnotnull(extracted_date" in text and "extracted_date#" in text
    assert "GreaterThan(extraction_timestamp" in text
    assert out.count() == read_table(spark, sf_small, "market_snapshots").where(
        f"extraction_timestamp > timestamp'{mark.strftime('%Y-%m-%d %H:%M:%S')}'").count()


def test_leaderboard_limits_groups_before_the_shuffle(spark, sf_small):
    df = reports.top_markets_by_volume(spark, sf_small)
    df.collect()
    assert "WindowGroupLimit" in full_plan(df)


def test_dimension_uses_an_aggregate_not_a_window(spark, sf_small):
    from marketlake.operators import markets as M
    dim_plan = full_plan(M.market_dimension(models.staged(spark, sf_small)))
    assert "Window" not in dim_plan and "Aggregate" in dim_plan


def test_full_build_joins_dimension_to_stats_not_outcomes(spark, sf_small):
    from marketlake.operators import markets as M
    text = plan(M.market_performance(read_table(spark, sf_small, "market_snapshots")))
    joins = text.count("Join")
    assert joins == 2


def test_outcomes_move_in_their_lists_until_the_mart_is_joined(spark):
    from pyspark.sql import functions as F

    from marketlake.operators import markets as M
    from marketlake.schemas import RAW
    at = dt.datetime(2025, 3, 3)
    rows = [(slug, "t", "u", 1.0, 1.0, 1.0, [], [("Yes", p, 0.0), ("Yes", p / 2, 0.1), (None, None, None)], None, at, at)
            for slug in ("a", None) for p in (0.2, 0.4)]
    staged = M.stage_markets(spark.createDataFrame(rows, RAW))
    outcomes = M.outcomes_fact(M.explode_outcomes(M.by_snapshot(staged)))
    assert sorted(map(repr, outcomes.collect())) == sorted(map(repr, M.outcomes_fact(M.explode_outcomes(staged)).collect()))
    text = plan(M.market_performance(spark.createDataFrame(rows, RAW).withColumn("title", F.upper("title"))))
    moved = [line for line in text.splitlines() if "Exchange hashpartitioning(" in line]
    assert moved and not any("outcome_title" in line for line in moved)


@pytest.mark.parametrize("job", [models.market_stats_fact, models.outcomes_fact])
def test_facts_are_stored_with_one_shuffle(spark, sf_small, monkeypatch, job):
    from marketlake.plans import refresh
    plans, write = [], refresh.write_partitioned_clustered
    monkeypatch.setattr(refresh, "write_partitioned_clustered",
                        lambda df, *a, **b: plans.append(plan(df)) or write(df, *a, **b))
    stored = job(spark, sf_small)
    assert len(plans) == 1 and plans[0].count("Exchange ") == 1 and "Exchange rangepartitioning(" in plans[0]
    assert not {"extracted_date"} & set(stored.columns)
