import pytest

from marketlake.plans import reports as J
from tests.oracle import assert_same, duck

CASES = [
    (J.daily_outcome_probability, J.WATCHLIST_DAILY_PROBABILITY_SQL),
    (J.volume_by_category, J.CATEGORY_VOLUME_SQL),
    (J.category_sector_volume, J.SECTOR_VOLUME_SQL),
    (J.top_markets_by_volume, J.CATEGORY_LEADERBOARD_SQL),
    (J.url_source_breakdown, J.TRAFFIC_SOURCE_MARKETS_SQL),
    (J.daily_volume_change, J.DAILY_VOLUME_CHANGE_SQL),
    (J.market_activity_calendar, J.ACTIVITY_CALENDAR_SQL),
    (J.missed_snapshot_report, J.MISSED_SLOTS_SQL),
    (J.outcome_probability_pivot, J.YES_NO_PIVOT_SQL),
    (J.outcome_probability_sum_check, J.PROBABILITY_SUM_OFF_SQL),
    (J.market_title_history, J.TITLE_PERIODS_SQL),
    (J.market_lifecycle, J.MARKET_LIFECYCLE_SQL),
    (J.stale_market_report, J.STALE_MARKETS_BY_CATEGORY_SQL),
    (J.biggest_probability_moves, J.BIGGEST_MOVES_SQL),
    (J.payload_field_profile, J.FIELD_PROFILE_SQL),
    (J.dashboard_filter_values, J.FILTER_VALUES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_report_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_report_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_distinct_estimates_within_five_percent(spark, sf_mid):
    got = {r.day: r for r in J.approx_distinct_markets_by_day(spark, sf_mid).collect()}
    exact = duck(sf_mid).sql("""
        SELECT CAST(timezone('UTC', extraction_timestamp) AS DATE) d, count(DISTINCT slug), count(*)
        FROM market_snapshots GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for d, n, rows in exact:
        assert abs(got[d].markets_estimate - n) <= 0.05 * n
        assert got[d].rows == rows


def test_quantile_ranks_within_one_percent(spark, odd_dir):
    got = J.approx_probability_quantiles(spark, odd_dir).collect()
    from marketlake.plans.models import OUTCOMES_FACT_SQL
    values = duck(odd_dir).sql(f"""
        SELECT CAST(timezone('UTC', data_extracted_at) AS DATE) d, list(probability)
        FROM ({OUTCOMES_FACT_SQL}) WHERE probability IS NOT NULL GROUP BY 1""").fetchall()
    by_day = dict(values)
    assert {r.day for r in got} == set(by_day)
    for r in got:
        vals = by_day[r.day]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, odd_dir):
    got = {r.slug: r for r in J.heavy_hitter_markets(spark, odd_dir).collect()}
    rows = duck(odd_dir).sql("SELECT slug, count(*) FROM market_snapshots GROUP BY 1").fetchall()
    total = sum(c for _, c in rows)
    for slug, c in rows:
        if c >= 0.01 * total:
            assert slug in got and abs(got[slug].estimated_rows - c) <= 0.001 * total
        if c < 0.009 * total:
            assert slug not in got
    assert "aldoria-general-election-winner" in got
