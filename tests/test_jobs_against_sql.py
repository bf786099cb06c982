"""Test that every job expressible in SQL matches its DuckDB reference query."""

import pytest

from meterwise.plans import (
    demand,
    demand_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    incremental,
    incremental_sql,
    labelling,
    labelling_sql,
    loading,
    loading_sql,
    time_series,
    time_series_sql,
)
from meterwise.streaming import ingest, results_sql, rollups, scoring
from tests.support import assert_matches_sql, setting

JOBS = {
    loading.csv_scan: loading_sql.CSV_SCAN,
    loading.csv_scan_auto: loading_sql.CSV_SCAN_AUTO,
    loading.file_validation: loading_sql.FILE_VALIDATION,
    loading.load_clean_files: loading_sql.LOAD_CLEAN_FILES,
    loading.import_exports: loading_sql.IMPORT_EXPORTS,
    loading.export_measure_series: loading_sql.EXPORT_MEASURE_SERIES,
    loading.clean_readings: loading_sql.CLEAN_READINGS,
    loading.dated_readings: loading_sql.DATED_READINGS,
    loading.rejected_readings: loading_sql.REJECTED_READINGS,
    loading.missing_value_profile: loading_sql.MISSING_VALUE_PROFILE,
    loading.cap_earliest: loading_sql.CAP_EARLIEST,
    demand.demand_feed: demand_sql.DEMAND_FEED,
    demand.demand_feed_problems: demand_sql.DEMAND_FEED_PROBLEMS,
    demand.demand_feed_filter: demand_sql.DEMAND_FEED_FILTER,
    demand.demand_left_join: demand_sql.DEMAND_LEFT_JOIN,
    demand.demand_enrich: demand_sql.DEMAND_ENRICH,
    demand.regional_demand_asof: demand_sql.REGIONAL_DEMAND_ASOF,
    demand.demand_correlation: demand_sql.DEMAND_CORRELATION,
    demand.weather_correlation: demand_sql.WEATHER_CORRELATION,
    incremental.readings_upsert: incremental_sql.READINGS_UPSERT,
    incremental.demand_feed_upsert: incremental_sql.DEMAND_FEED_UPSERT,
    incremental.daily_means_refresh: incremental_sql.DAILY_MEANS_REFRESH,
    time_series.forward_fill: time_series_sql.FORWARD_FILL,
    time_series.consumption_trace: time_series_sql.CONSUMPTION_TRACE,
    time_series.resample_daily: time_series_sql.RESAMPLE_DAILY,
    time_series.resample_calendar: time_series_sql.RESAMPLE_CALENDAR,
    time_series.resample_fixed_width: time_series_sql.RESAMPLE_FIXED_WIDTH,
    time_series.chronological_split: time_series_sql.CHRONOLOGICAL_SPLIT,
    time_series.series_gaps: time_series_sql.SERIES_GAPS,
    exploration.readings_preview: exploration_sql.READINGS_PREVIEW,
    exploration.dataset_overview: exploration_sql.DATASET_OVERVIEW,
    exploration.meter_describe: exploration_sql.METER_DESCRIBE,
    exploration.histogram: exploration_sql.HISTOGRAM,
    exploration.kde: exploration_sql.KDE,
    exploration.box_stats: exploration_sql.BOX_STATS,
    exploration.box_outliers: exploration_sql.BOX_OUTLIERS,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.enriched_overview: exploration_sql.ENRICHED_OVERVIEW,
    exploration.enriched_correlation_matrix: exploration_sql.ENRICHED_CORRELATION_MATRIX,
    exploration.exploration_report: exploration_sql.EXPLORATION_REPORT,
    labelling.high_consumption: labelling_sql.HIGH_CONSUMPTION,
    labelling.energy_features: labelling_sql.ENERGY_FEATURES,
    labelling.weather_features: labelling_sql.WEATHER_FEATURES,
    labelling.meter_daily_summary: labelling_sql.METER_DAILY_SUMMARY,
    labelling.weekly_load_profile: labelling_sql.WEEKLY_LOAD_PROFILE,
    labelling.high_consumption_episodes: labelling_sql.HIGH_CONSUMPTION_EPISODES,
    labelling.split_balance: labelling_sql.SPLIT_BALANCE,
    labelling.stratified_folds_ordered: labelling_sql.STRATIFIED_FOLDS_ORDERED,
    labelling.contiguous_folds: labelling_sql.CONTIGUOUS_FOLDS,
    labelling.standard_scale: labelling_sql.STANDARD_SCALE,
    evaluation.threshold_predict: evaluation_sql.THRESHOLD_PREDICT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.fold_summary: evaluation_sql.FOLD_SUMMARY,
    evaluation.regression_metrics: evaluation_sql.REGRESSION_METRICS,
    evaluation.best_family: evaluation_sql.BEST_FAMILY,
    ingest.stream_file_ingest: results_sql.FILE_LEDGER,
    ingest.stream_clean_readings: results_sql.DISTINCT_READINGS,
    rollups.stream_hourly_means: results_sql.HOURLY_MEANS,
    rollups.stream_demand_join: results_sql.REGION_DAYS,
    rollups.stream_accuracy_monitor: results_sql.DAILY_ACCURACY,
    scoring.stream_high_consumption: results_sql.ALERTS,
}

parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), JOBS[job], small_dir)


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_split_groups_and_non_utc_timezone(
    spark, awkward_dir, split_groups, job
):
    with setting(spark, "spark.sql.session.timeZone", "America/St_Johns"):
        assert_matches_sql(job(spark, awkward_dir), JOBS[job], awkward_dir)
