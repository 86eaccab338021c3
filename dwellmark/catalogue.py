"""Registry of jobs that can be run by name, listed in pipeline order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from dwellmark.plans.features import basic, history, market, refresh, revisions, table
from dwellmark.plans.ingest import deliveries, landing, statistics
from dwellmark.plans.location import (
    clusters,
    complexes,
    distances,
    gazetteer,
    geocoding,
    matching,
    names,
    transport,
)
from dwellmark.plans.modelling import (
    baseline,
    comparisons,
    delivery,
    final,
    linear,
    ordered,
    penalties,
    recipe,
    shift,
    trees,
)
from dwellmark.plans.preparation import cleaning, encoding, gaps, matrix, splits
from dwellmark.plans.profiling import completeness, distributions, estimates
from dwellmark.plans.quality import audits, rules
from dwellmark.streaming import aggregates, enrichment

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Ingest": (
        statistics.rate_feed_ingest,
        statistics.population_feed_ingest,
        deliveries.deal_csv_schema,
        deliveries.deal_csv_load,
        landing.deal_csv_import,
        deliveries.deal_csv_round_trip,
        deliveries.size_capped_extract,
    ),
    "Profiling": (
        completeness.deal_preview,
        completeness.column_profile,
        completeness.missing_data_report,
        completeness.address_null_report,
        completeness.missing_coordinate_rows,
        completeness.placeholder_value_counts,
        distributions.numeric_describe,
        distributions.area_box_stats,
        distributions.area_histogram,
        distributions.price_correlations,
        distributions.district_median_price,
        distributions.covariate_shift,
        estimates.approx_percentiles,
        estimates.approx_distinct_counts,
        estimates.approx_outlier_fences,
        estimates.approx_district_median_price,
    ),
    "Quality": (
        rules.validate_deals,
        rules.district_list_coverage,
        rules.table_shape_check,
        audits.cancellation_conflicts,
        audits.cancellation_price_stats,
        audits.multiple_build_years,
    ),
    "Location": (
        geocoding.lookup_addresses,
        geocoding.geocode_reply_parse,
        geocoding.geocode_addresses,
        geocoding.geocode_spelling_cascade,
        geocoding.continue_lookup,
        geocoding.coordinate_backfill,
        geocoding.geocode_rejects,
        geocoding.coordinate_null_counts,
        gazetteer.gazetteer_backfill,
        gazetteer.location_audit,
        matching.address_similarity_match,
        matching.similar_address_backfill,
        names.complex_name_variants,
        complexes.complex_resolution,
        complexes.resolved_transport_profile,
        complexes.resolved_transport_features,
        transport.transport_features,
        transport.geocoded_transport_features,
        transport.transport_profile_by_name,
        transport.transport_name_conflicts,
        transport.transit_score,
        distances.landmark_distances,
        distances.river_course_distance,
        distances.leader_distance,
        clusters.location_clusters,
    ),
    "Features": (
        basic.deal_row_features,
        basic.brand_tiers,
        basic.calendar_features,
        basic.complex_features,
        basic.interaction_features,
        history.complex_price_history,
        ordered.ordered_target_encoding,
        ordered.nested_target_encoding,
        market.deal_rate_features,
        market.deal_population_features,
        revisions.rate_revision_merge,
        table.feature_table,
        table.raw_to_features_run,
        refresh.refresh_features,
    ),
    "Preparation": (
        cleaning.sparse_column_screen,
        cleaning.screened_sales,
        cleaning.area_outlier_filter,
        gaps.interpolate_gaps,
        gaps.impute_mode,
        gaps.impute_by_region,
        gaps.impute_by_regression,
        gaps.imputation_comparison,
        encoding.category_codes,
        encoding.scale_and_one_hot,
        splits.holdout_split,
        splits.time_series_folds,
        splits.recent_training_set,
        matrix.baseline_prepare,
    ),
    "Modelling": (
        baseline.baseline_forest_validation,
        baseline.baseline_forest_submission,
        baseline.forest_importance,
        baseline.permutation_importance,
        baseline.forest_error_cohorts,
        baseline.error_cohort_comparison,
        delivery.delivery_pricing,
        linear.linear_price_fit,
        linear.validation_error_by_district,
        linear.calibration_line,
        linear.kfold_validation,
        linear.time_series_validation,
        linear.recent_window_comparison,
        linear.lasso_select,
        penalties.lasso_penalty_path,
        shift.shift_weighted_fit,
        trees.boosted_price_model,
        ordered.early_stopped_boosting,
        ordered.boosting_explanations,
        delivery.boosted_delivery_pricing,
        trees.boosted_time_series_validation,
        trees.voting_ensemble,
        trees.stacking_ensemble,
        trees.grid_search_refit,
        comparisons.location_feature_comparison,
        comparisons.enrichment_comparison,
        trees.prediction_explanations,
        final.neural_interaction_model,
        final.final_ensemble_submission,
        recipe.recipe_tuning,
        recipe.recipe_submission,
        delivery.final_models_pricing,
    ),
    "Streaming": (
        enrichment.stream_deal_features,
        enrichment.stream_transport_features,
        enrichment.stream_validation_counts,
        enrichment.stream_price_scoring,
        aggregates.stream_geocode_cache,
        aggregates.stream_district_monthly_prices,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
