"""Jobs over the small data sets compared with their reference SQL run by DuckDB."""

import itertools

import numpy as np
import pytest

from leadrank.plans import evaluation, extract, monitoring, preparation, profiling, refresh, requests
from tests.helpers import  scale_dir

JOBS = {
    "segment_mean_metrics_at_k": (evaluation.segment_mean_metrics_at_k, evaluation.SEGMENT_MEAN_METRICS_AT_K_SQL),
    "segment_response_lift": (evaluation.segment_response_lift, evaluation.SEGMENT_RESPONSE_LIFT_SQL),
    "score_ranking": (evaluation.score_ranking, evaluation.SCORE_RANKING_SQL),
    "metrics_at_k": (evaluation.metrics_at_k, evaluation.METRICS_AT_K_SQL),
    "model_leaderboard": (evaluation.model_leaderboard, evaluation.MODEL_LEADERBOARD_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "roc_curve": (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    "cumulative_gain": (evaluation.cumulative_gain, evaluation.CUMULATIVE_GAIN_SQL),
    "lift_curve": (evaluation.lift_curve, evaluation.LIFT_CURVE_SQL),
    "capture_at_budget": (evaluation.capture_at_budget, evaluation.CAPTURE_AT_BUDGET_SQL),
    "calls_for_target": (evaluation.calls_for_target, evaluation.CALLS_FOR_TARGET_SQL),
    "call_list": (evaluation.call_list, evaluation.CALL_LIST_SQL),
    "top_n_scores": (evaluation.top_n_scores, evaluation.TOP_N_SCORES_SQL),
    "accuracy_at_threshold": (evaluation.accuracy_at_threshold, evaluation.ACCURACY_AT_THRESHOLD_SQL),
    "no_skill_baseline": (evaluation.no_skill_baseline, evaluation.NO_SKILL_BASELINE_SQL),
    "extract_customer_table": (extract.extract_customer_table, extract.EXTRACT_CUSTOMER_TABLE_SQL),
    "csv_snapshot_roundtrip": (extract.csv_snapshot_roundtrip, extract.CSV_SNAPSHOT_ROUNDTRIP_SQL),
    "table_shape": (profiling.table_shape, profiling.TABLE_SHAPE_SQL),
    "schema_report": (profiling.schema_report, profiling.SCHEMA_REPORT_SQL),
    "numeric_column_list": (profiling.numeric_column_list, profiling.NUMERIC_COLUMN_LIST_SQL),
    "null_counts": (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    "central_tendency": (profiling.central_tendency, profiling.CENTRAL_TENDENCY_SQL),
    "dispersion": (profiling.dispersion, profiling.DISPERSION_SQL),
    "skew_kurtosis": (profiling.skew_kurtosis, profiling.SKEW_KURTOSIS_SQL),
    "numeric_profile": (profiling.numeric_profile, profiling.NUMERIC_PROFILE_SQL),
    "head_rows": (profiling.head_rows, profiling.HEAD_ROWS_SQL),
    "transpose_preview": (profiling.transpose_preview, profiling.TRANSPOSE_PREVIEW_SQL),
    "sample_customers": (profiling.sample_customers, profiling.SAMPLE_CUSTOMERS_SQL),
    "group_sum_vintage_by_age": (profiling.group_sum_vintage_by_age, profiling.GROUP_SUM_VINTAGE_BY_AGE_SQL),
    "group_mean_premium_by_age": (profiling.group_mean_premium_by_age, profiling.GROUP_MEAN_PREMIUM_BY_AGE_SQL),
    "group_count_by_gender": (profiling.group_count_by_gender, profiling.GROUP_COUNT_BY_GENDER_SQL),
    "value_counts": (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    "crosstab_counts": (profiling.crosstab_counts, profiling.CROSSTAB_COUNTS_SQL),
    "segment_response": (profiling.segment_response, profiling.SEGMENT_RESPONSE_SQL),
    "binned_group_mean": (profiling.binned_group_mean, profiling.BINNED_GROUP_MEAN_SQL),
    "histogram_fixed": (profiling.histogram_fixed, profiling.HISTOGRAM_FIXED_SQL),
    "histogram_auto": (profiling.histogram_auto, profiling.HISTOGRAM_AUTO_SQL),
    "kernel_density": (profiling.kernel_density, profiling.KERNEL_DENSITY_SQL),
    "pearson_matrix": (profiling.pearson_matrix, profiling.PEARSON_MATRIX_SQL),
    "kendall_matrix": (profiling.kendall_matrix, profiling.KENDALL_MATRIX_SQL),
    "hypothesis_report": (profiling.hypothesis_report, profiling.HYPOTHESIS_REPORT_SQL),
    "feature_stage": (preparation.feature_stage, preparation.FEATURE_STAGE_SQL),
    "minmax_scale": (preparation.minmax_scale, preparation.MINMAX_SCALE_SQL),
    "robust_scale": (preparation.robust_scale, preparation.ROBUST_SCALE_SQL),
    "target_encode": (preparation.target_encode, preparation.TARGET_ENCODE_SQL),
    "fit_feature_state": (preparation.fit_feature_state, preparation.FIT_FEATURE_STATE_SQL),
    "prepare_features": (preparation.prepare_features, preparation.PREPARE_FEATURES_SQL),
    "train_validation_split": (preparation.train_validation_split, preparation.TRAIN_VALIDATION_SPLIT_SQL),
    "stratified_folds": (preparation.stratified_folds, preparation.STRATIFIED_FOLDS_SQL),
    "repeated_stratified_folds": (preparation.repeated_stratified_folds, preparation.REPEATED_STRATIFIED_FOLDS_SQL),
    "parse_request_records": (requests.parse_request_records, requests.PARSE_REQUEST_RECORDS_SQL),
    "request_payload_audit": (requests.request_payload_audit, requests.REQUEST_PAYLOAD_AUDIT_SQL),
    "compare_model_runs": (evaluation.compare_model_runs, evaluation.COMPARE_MODEL_RUNS_SQL),
    "refresh_customer_table": (refresh.refresh_customer_table, refresh.REFRESH_CUSTOMER_TABLE_SQL),
    "source_table_audit": (monitoring.source_table_audit, monitoring.SOURCE_TABLE_AUDIT_SQL),
    "request_input_drift": (monitoring.request_input_drift, monitoring.REQUEST_INPUT_DRIFT_SQL),
    "score_calibration": (monitoring.score_calibration, monitoring.SCORE_CALIBRATION_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request):
    return scale_dir(request.param)


def test_approximate_jobs_stay_within_their_allowance(spark):
    d = scale_dir("sf0.001")
    exact = {r["model"]: r["roc_auc"] for r in evaluation.roc_auc(spark, d).collect()}
    approx = {r["model"]: r["roc_auc"] for r in evaluation.approx_roc_auc(spark, d).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(exact[m] - approx[m]) <= 0.01 for m in exact)
    prof = {r["attribute"]: r for r in profiling.approx_numeric_profile(spark, d).collect()}
    cust = profiling.customers(spark, d)
    for col in ("age", "annual_premium", "vintage"):
        vals = sorted(r[0] for r in cust.select(col).where(f"{col} IS NOT NULL").collect())
        n = len(vals)
        for p, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            got = prof[col][key]
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - n * p) for i in ranks) <= 0.01 * n + 1


def test_bootstrap_interval_is_close_to_the_exact_one(spark, data):
    values = {}
    for r in profiling._per_age_means(spark, data).collect():
        values.setdefault(r["band"], []).append(r["mean_vintage"])
    found = profiling.bootstrap_mean_ci(spark, data).collect()
    assert {r["band"] for r in found} == set(values)
    for r in found:
        own = values[r["band"]]
        means = np.mean(list(itertools.product(own, repeat=len(own))), axis=1)
        low, high = np.percentile(means, [2.5, 97.5])
        allowed = 0.05 * (max(own) - min(own)) + 1e-9
        assert abs(r["ci_low"] - low) <= allowed and abs(r["ci_high"] - high) <= allowed
        assert min(own) - 1e-9 <= r["ci_low"] <= r["mean"] + 1e-9 and r["mean"] == pytest.approx(means.mean())
