"""Job catalog, grouped by functional area."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from erario.plans.analysis.anomalies import budget_anomaly_ranking
from erario.plans.analysis.forecast import collection_forecast
from erario.plans.analysis.imputation import learned_amount_imputation
from erario.plans.analysis.linking import (
    entity_identity_clusters,
    place_name_matching,
    survey_reporting_coverage,
)
from erario.plans.analysis.outliers import (
    iterative_outlier_trim,
    revenue_group_outliers,
    survey_question_outliers,
)
from erario.plans.analysis.segments import entity_funding_segments
from erario.plans.bronze.landing import (
    bronze_integrity_check,
    bronze_row_snapshots,
    bronze_snapshot_ingest,
)
from erario.plans.bronze.runs import (
    bronze_duplicate_files,
    bronze_run_summary,
    bronze_snapshot_diff,
)
from erario.plans.gold.build import gold_build, gold_join_coverage
from erario.plans.gold.downloads import warehouse_from_downloads
from erario.plans.gold.reconciliation import revenue_money_reconciliation
from erario.plans.history.entities import entity_dimension_merge, entity_name_history
from erario.plans.history.reissues import revenue_reissue_upsert
from erario.plans.loading.files import (
    registry_file_load,
    revenue_file_rejects,
    revenue_files_consolidate,
    revenue_header_drift,
    survey_file_load,
)
from erario.plans.loading.flatten import survey_flatten_sources
from erario.plans.mart.dashboards import (
    mart_budget_alerts,
    mart_efficiency_ranking,
    mart_funding_shares,
    mart_monthly_trends,
    mart_national_summary,
    mart_territory_rollup,
)
from erario.plans.mart.database import mart_database_load
from erario.plans.mart.delivery import mart_constraint_check
from erario.plans.mart.dimensions import (
    mart_dim_entity,
    mart_dim_financial,
    mart_dim_location,
    mart_dim_time,
)
from erario.plans.mart.periods import mart_period_summary
from erario.plans.mart.refresh import mart_full_refresh
from erario.plans.profiling.distributions import (
    amount_distribution,
    approx_group_quantiles,
    revenue_histograms,
    survey_histograms,
)
from erario.plans.profiling.structure import (
    approx_column_cardinality,
    duplicate_share,
    registry_code_frequencies,
    registry_numeric_summary,
    registry_schema_report,
    revenue_code_frequencies,
    revenue_overview,
    row_completeness,
    survey_code_frequencies,
)
from erario.plans.quality.overall import (
    orphan_keys,
    quality_dimension_ranking,
    quality_global_score,
)
from erario.plans.quality.registry import (
    registry_distinct_scorecard,
    registry_extra_rule_results,
    registry_negative_scan,
    registry_null_profile,
    registry_quality_scorecard,
    registry_rule_results,
    registry_rule_violations,
    registry_total_mismatches,
)
from erario.plans.quality.revenue import (
    revenue_amount_violations,
    revenue_duplicate_rows,
    revenue_field_violations,
    revenue_name_conflicts,
    revenue_null_profile,
    revenue_period_coverage,
    revenue_quality_matrix,
    revenue_quality_scorecard,
    revenue_rule_report,
    revenue_rule_results,
    revenue_violation_samples,
)
from erario.plans.quality.survey import (
    survey_date_violations,
    survey_duplicate_rows,
    survey_invalid_values,
    survey_null_profile,
    survey_quality_scorecard,
    survey_rule_results,
    survey_unit_quality,
    survey_value_violations,
)
from erario.plans.silver.audits import (
    audit_dimension_summary,
    registry_audit_log,
    revenue_audit_log,
    revenue_dedup_loss,
    revenue_row_funnel,
    survey_audit_log,
)
from erario.plans.silver.changes import (
    registry_dropped_rows,
    revenue_amount_corrections,
    revenue_dropped_rows,
    survey_dropped_rows,
)
from erario.plans.silver.comparison import (
    registry_tier_comparison,
    revenue_tier_comparison,
    survey_tier_comparison,
)
from erario.plans.silver.registry import (
    registry_silver_audited,
    registry_silver_repair,
    registry_silver_simple,
)
from erario.plans.silver.repaired import silver_verification
from erario.plans.silver.revenue import (
    revenue_silver_audited,
    revenue_silver_repair,
    revenue_silver_simple,
)
from erario.plans.silver.survey import (
    survey_silver_audited,
    survey_silver_repair,
    survey_silver_simple,
)
from erario.plans.warehouse import warehouse_end_to_end
from erario.streaming.monitors import (
    stream_download_changes,
    stream_survey_daily_quality,
)
from erario.streaming.revenue import (
    stream_reissue_current_totals,
    stream_revenue_quality_gate,
)

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "bronze": (
        bronze_snapshot_ingest,
        bronze_integrity_check,
        bronze_row_snapshots,
        bronze_run_summary,
        bronze_snapshot_diff,
        bronze_duplicate_files,
    ),
    "loading": (
        revenue_files_consolidate,
        registry_file_load,
        survey_file_load,
        revenue_file_rejects,
        revenue_header_drift,
        survey_flatten_sources,
    ),
    "profiling": (
        amount_distribution,
        revenue_histograms,
        survey_histograms,
        approx_group_quantiles,
        registry_schema_report,
        registry_numeric_summary,
        row_completeness,
        duplicate_share,
        revenue_overview,
        revenue_code_frequencies,
        registry_code_frequencies,
        survey_code_frequencies,
        approx_column_cardinality,
    ),
    "quality": (
        quality_global_score,
        quality_dimension_ranking,
        orphan_keys,
        registry_rule_results,
        registry_rule_violations,
        registry_extra_rule_results,
        registry_null_profile,
        registry_quality_scorecard,
        registry_distinct_scorecard,
        registry_total_mismatches,
        registry_negative_scan,
        revenue_quality_scorecard,
        revenue_rule_results,
        revenue_amount_violations,
        revenue_field_violations,
        revenue_null_profile,
        revenue_name_conflicts,
        revenue_period_coverage,
        revenue_duplicate_rows,
        revenue_rule_report,
        revenue_violation_samples,
        revenue_quality_matrix,
        survey_quality_scorecard,
        survey_rule_results,
        survey_null_profile,
        survey_value_violations,
        survey_date_violations,
        survey_invalid_values,
        survey_unit_quality,
        survey_duplicate_rows,
    ),
    "silver": (
        revenue_audit_log,
        registry_audit_log,
        survey_audit_log,
        audit_dimension_summary,
        revenue_dropped_rows,
        registry_dropped_rows,
        survey_dropped_rows,
        revenue_amount_corrections,
        revenue_row_funnel,
        revenue_dedup_loss,
        revenue_tier_comparison,
        registry_tier_comparison,
        survey_tier_comparison,
        registry_silver_simple,
        registry_silver_repair,
        registry_silver_audited,
        silver_verification,
        revenue_silver_simple,
        revenue_silver_repair,
        revenue_silver_audited,
        survey_silver_simple,
        survey_silver_repair,
        survey_silver_audited,
    ),
    "gold": (
        gold_build,
        gold_join_coverage,
        revenue_money_reconciliation,
    ),
    "mart": (
        mart_national_summary,
        mart_territory_rollup,
        mart_efficiency_ranking,
        mart_funding_shares,
        mart_monthly_trends,
        mart_budget_alerts,
        mart_database_load,
        mart_constraint_check,
        mart_dim_time,
        mart_dim_location,
        mart_dim_entity,
        mart_dim_financial,
        mart_period_summary,
        mart_full_refresh,
    ),
    "warehouse": (warehouse_end_to_end, warehouse_from_downloads),
    "history": (
        entity_dimension_merge,
        entity_name_history,
        revenue_reissue_upsert,
    ),
    "streaming": (
        stream_survey_daily_quality,
        stream_download_changes,
        stream_revenue_quality_gate,
        stream_reissue_current_totals,
    ),
    "analysis": (
        budget_anomaly_ranking,
        collection_forecast,
        learned_amount_imputation,
        place_name_matching,
        entity_identity_clusters,
        survey_reporting_coverage,
        revenue_group_outliers,
        survey_question_outliers,
        iterative_outlier_trim,
        entity_funding_segments,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}


def accepts_option(job: Job, option: str) -> bool:
    """Check whether the job's signature includes the given option, such as `root`."""
    return option in inspect.signature(job).parameters
