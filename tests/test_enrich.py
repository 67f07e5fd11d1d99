import pytest

from marketlake.plans import enrich as J
from tests.oracle import assert_same

CASES = [
    (J.add_surrogate_key, J.OUTCOME_KEYS_SQL),
    (J.null_safe_total, J.VOLUME_24H_PLUS_LIQUIDITY_SQL),
    (J.null_safe_difference, J.VOLUME_BEFORE_LAST_DAY_SQL),
    (J.zero_safe_ratio, J.LIQUIDITY_TURNOVER_SQL),
    (J.equi_width_histogram, J.PROBABILITY_BUCKET_COUNTS_SQL),
    (J.add_url_host, J.URL_HOSTS_SQL),
    (J.add_url_path, J.URL_PATHS_SQL),
    (J.add_url_parameter, J.URL_SOURCES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_enrich_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_enrich_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
