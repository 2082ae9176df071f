"""Feature tables against their reference SQL, on generated and odd data."""

import pytest

from cohort_analytics.operators import features, rules
from cohort_analytics.plans import jobs
from table_checks import AS_OF, assert_frames_match, run_sql, spark_pdf


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_warehouse_features_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = spark_pdf(jobs.warehouse_kid_features(spark, d, AS_OF))
    exp = run_sql(d, features.WAREHOUSE_KID_FEATURES_SQL)
    assert_frames_match(got, exp, ["kid_id"])


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ml_features_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = spark_pdf(jobs.ml_kid_features(spark, d, AS_OF))
    exp = run_sql(d, features.ML_KID_FEATURES_SQL)
    assert_frames_match(got, exp, ["kid_id"])


def test_at_risk_mart_matches_sql(spark, sf01):
    got = spark_pdf(jobs.at_risk_mart(spark, sf01, AS_OF))
    sql = "with wf as (" + features.WAREHOUSE_KID_FEATURES_SQL + ")" + rules.AT_RISK_MART_SQL
    exp = run_sql(sf01, sql)
    assert_frames_match(got, exp, ["kid_id"])
