"""Each job equals a DuckDB statement of the same rules over the same tables."""

import pytest

from rentforge.plans import learning, listings, market, monitoring, preparation, serving
from rentforge.streaming import jobs as streaming
from rentforge.testing import compare, duckdb_connection

CASES = {
    "region_filter": (preparation.region_filter, preparation.METRO_OFFERS_SQL),
    "district_from_path": (preparation.district_from_path, preparation.DISTRICT_COUNTS_SQL),
    "schema_mapping": (preparation.schema_mapping, preparation.MAPPED_OFFERS_SQL),
    "missing_profile": (preparation.missing_profile, preparation.MISSING_SHARES_SQL),
    "duplicate_count": (preparation.duplicate_count, preparation.DUPLICATE_COUNTS_SQL),
    "range_violations": (preparation.range_violations, preparation.RANGE_VIOLATION_COUNTS_SQL),
    "target_profile": (preparation.target_profile, preparation.TARGET_SUMMARY_SQL),
    "validation_report": (preparation.validation_report, preparation.VALIDATION_REPORT_SQL),
    "request_contract": (preparation.request_contract, preparation.REQUEST_VERDICTS_SQL),
    "impute_numeric": (preparation.impute_numeric, preparation.NUMERIC_FILLS_SQL),
    "impute_categorical": (preparation.impute_categorical, preparation.CATEGORY_FILLS_SQL),
    "deduplicate": (preparation.deduplicate, preparation.FIRST_LAST_SINGLE_SCRAPES_SQL),
    "outliers_iqr": (preparation.outliers_iqr, preparation.IQR_FENCED_RENTS_SQL),
    "outliers_zscore": (preparation.outliers_zscore, preparation.ZSCORE_FENCED_RENTS_SQL),
    "enforce_range": (preparation.enforce_range, preparation.AREA_RANGE_SQL),
    "cleaning_recipe": (preparation.cleaning_recipe, preparation.CLEANED_OFFERS_SQL),
    "cleaning_audit": (preparation.cleaning_audit, preparation.CLEANING_STEP_COUNTS_SQL),
    "engineer_features": (preparation.engineer_features, preparation.OFFER_FEATURES_SQL),
    "prepare_modelling_table": (preparation.prepare_modelling_table, preparation.MODELLING_TABLE_SQL),
    "category_vocabulary": (preparation.category_vocabulary, preparation.CATEGORY_COUNTS_SQL),
    "tree_ensemble_score": (serving.tree_ensemble_score, serving.ENSEMBLE_SCORES_SQL),
    "regression_metrics": (serving.regression_metrics, serving.SERVED_ACCURACY_SQL),
    "conformal_calibrate": (serving.conformal_calibrate, serving.CONFORMAL_RADIUS_SQL),
    "conformal_interval": (serving.conformal_interval, serving.EVALUATION_INTERVALS_SQL),
    "interval_coverage": (serving.interval_coverage, serving.INTERVAL_COVERAGE_SQL),
    "calibrate_by_district": (serving.calibrate_by_district, serving.DISTRICT_CALIBRATION_SQL),
    "batch_score": (serving.batch_score, serving.BATCH_SCORES_SQL),
    "errors_by_segment": (serving.errors_by_segment, serving.DISTRICT_ERRORS_SQL),
    "residual_profile": (serving.residual_profile, serving.RESIDUAL_MOMENTS_SQL),
    "worst_predictions": (serving.worst_predictions, serving.LARGEST_ERRORS_SQL),
    "error_analysis_report": (serving.error_analysis_report, serving.BANDED_ERRORS_SQL),
    "unseen_postcode_baseline_errors": (serving.unseen_postcode_baseline_errors, serving.UNSEEN_POSTCODE_ERRORS_SQL),
    "drift_check": (monitoring.drift_check, monitoring.REQUEST_DRIFT_SQL),
    "psi_between_snapshots": (monitoring.psi_between_snapshots, monitoring.SNAPSHOT_DRIFT_SQL),
    "serve_quotes_stream": (streaming.serve_quotes_stream, streaming.SERVED_LOG_SQL),
    "stream_drift": (streaming.stream_drift, monitoring.REQUEST_DRIFT_SQL),
    "weekly_request_drift": (streaming.weekly_request_drift, monitoring.WEEKLY_REQUEST_DRIFT_SQL),
    "split_region_holdout": (learning.split_region_holdout, learning.REGION_HOLDOUT_SQL),
    "split_temporal": (learning.split_temporal, learning.TEMPORAL_SPLIT_SQL),
    "baseline_mean": (learning.baseline_mean, learning.MEAN_BASELINE_SQL),
    "baseline_median": (learning.baseline_median, learning.MEDIAN_BASELINE_SQL),
    "log_target": (learning.log_target, learning.LOG_MEAN_BASELINE_SQL),
    "feature_names": (learning.feature_names, learning.FEATURE_SLOT_NAMES_SQL),
    "impute_and_scale": (learning.impute_and_scale, learning.SCALED_REQUEST_NUMERICS_SQL),
    "one_hot_encode": (learning.one_hot_encode, learning.REQUEST_SLOTS_SQL),
    "feature_vector": (learning.feature_vector, learning.REQUEST_VECTORS_SQL),
    "comparable_offers": (listings.comparable_offers, listings.COMPARABLE_OFFERS_SQL),
    "find_mispriced_offers": (listings.find_mispriced_offers, listings.MISPRICED_OFFERS_SQL),
    "district_rent_index": (market.district_rent_index, market.DISTRICT_RENT_INDEX_SQL),
    "repost_detection": (market.repost_detection, market.REPOSTS_SQL),
    "listing_lifetime": (market.listing_lifetime, market.LISTING_LIFETIMES_SQL),
    "district_supply": (market.district_supply, market.DISTRICT_SUPPLY_SQL),
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_connection(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_duckdb(spark, sf001, duck, name):
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, sf001).collect()]
    want = duck.execute(sql).fetchall()
    ok, msg = compare(got, want)
    assert ok, msg


def test_compare_splits_equals_duckdb(spark, sf001, duck):
    from rentforge.plans import comparison

    got = [tuple(r) for r in comparison.compare_splits(spark, sf001).collect()]
    ok, msg = compare(got, duck.execute(learning.SPLIT_BASELINES_SQL).fetchall())
    assert ok, msg
