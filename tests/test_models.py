import pytest

from marketlake.plans import models as J
from tests.oracle import assert_same

CASES = [
    (J.stage_markets, J.STAGED_MARKETS_SQL),
    (J.explode_outcomes, J.OUTCOME_ROWS_SQL),
    (J.market_stats_fact, J.STATS_FACT_SQL),
    (J.outcomes_fact, J.OUTCOMES_FACT_SQL),
    (J.market_dimension_latest, J.DIMENSION_SQL),
    (J.normalize_categories, J.NORMALIZED_CATEGORIES_SQL),
    (J.flatten_categories, J.FLATTENED_CATEGORIES_SQL),
    (J.join_market_dimension, J.OUTCOMES_WITH_DIMENSION_SQL),
    (J.join_snapshot_stats, J.OUTCOMES_WITH_STATS_SQL),
    (J.market_performance, J.MARKET_PERFORMANCE_SQL),
    (J.write_partitioned_clustered, J.MART_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES[2:], ids=[c[0].__name__ for c in CASES[2:]])
def test_model_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
