import pytest

from featureprep.plans import batch_jobs, profile_jobs, sql_text
from oracle import assert_matches_sql

PROFILE_ORACLES = ["profile_presence", "profile_numeric", "profile_histograms", "profile_strings",
                   "profile_top_values", "feature_presence_by_day", "train_eval_category_skew",
                   "train_split_statistics_by_user", "late_arrival_report"]
BATCH_ORACLES = ["batch_rows", "densify_batch"]


@pytest.mark.parametrize("name", PROFILE_ORACLES)
def test_profile_job_matches_sql(spark, sf_dir, name):
    assert_matches_sql(getattr(profile_jobs, name)(spark, sf_dir), sql_text(name), sf_dir)


@pytest.mark.parametrize("name", BATCH_ORACLES)
def test_batch_job_matches_sql(spark, sf_dir, name):
    assert_matches_sql(getattr(batch_jobs, name)(spark, sf_dir), sql_text(name), sf_dir)
