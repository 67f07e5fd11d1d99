import pytest

from marketlake.plans import transforms as J
from tests.oracle import assert_same

CASES = [
    (J.select_star_except, J.RAW_COLUMNS_PREFIXED_SQL),
    (J.blank_strings_to_null, J.RAW_WITH_BLANKS_AS_NULL_SQL),
    (J.unpivot_columns, J.STATS_LONG_SQL),
    (J.pivot_conditional, J.OUTCOME_TITLE_COUNTS_SQL),
    (J.deduplicate_rows, J.LAST_LOADED_ROWS_SQL),
    (J.top_column_values, J.END_DATE_FREQUENCIES_SQL),
    (J.union_tables, J.STATS_AND_DIMENSION_STACKED_SQL),
    (J.generate_number_series, J.SNAPSHOT_TIME_NUMBERS_SQL),
    (J.date_spine, J.HISTORY_DAYS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_transform_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_transform_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
