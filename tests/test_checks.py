import pytest

from marketlake.plans import checks as J
from tests.oracle import assert_same

CASES = [
    (J.check_not_null, J.NULL_SLUG_STAGED_ROWS_SQL),
    (J.check_unique, J.REPEATED_SLUGS_SQL),
    (J.check_unique_combination, J.REPEATED_SLUG_TIMES_SQL),
    (J.check_accepted_values, J.UNKNOWN_CATEGORIES_SQL),
    (J.check_not_accepted_values, J.PLACEHOLDER_END_DATES_SQL),
    (J.check_accepted_range, J.PROBABILITY_OUT_OF_RANGE_SQL),
    (J.check_expression, J.VOLUME_24H_ABOVE_TOTAL_SQL),
    (J.check_not_empty_string, J.BLANK_SLUGS_SQL),
    (J.check_at_least_one, J.MARKETS_WITHOUT_DAY_CHANGE_SQL),
    (J.check_not_constant, J.FROZEN_VOLUME_MARKETS_SQL),
    (J.check_not_null_proportion, J.SPARSE_DAY_CHANGE_MARKETS_SQL),
    (J.check_recency, J.STALE_MARKETS_SQL),
    (J.check_sequential_values, J.SNAPSHOT_GAPS_SQL),
    (J.check_exclusive_ranges, J.OVERLAPPING_TITLE_RANGES_SQL),
    (J.check_relationships, J.UNKNOWN_WATCHLIST_MARKETS_SQL),
    (J.check_equal_rowcount, J.ROWCOUNT_OUTCOMES_VS_MART_SQL),
    (J.check_fewer_rows, J.DIMENSION_VS_STATS_ROWS_SQL),
    (J.check_cardinality_equality, J.OUTCOME_ROW_CARDINALITY_DIFF_SQL),
    (J.configured_check_report, J.CONFIGURED_CHECKS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_check_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_check_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
