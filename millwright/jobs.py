"""Registry of jobs that can be run by name. Each takes a session and a source first, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from millwright.plans.changes import (
    held_reschedules,
    impact,
    incremental_star,
    merging,
    snapshots,
    stable_ids,
    versions,
)
from millwright.plans.loading import (
    bulk_export,
    database_jobs,
    dump_ingest,
    extracts,
    refresh,
)
from millwright.plans.matching import linked_orders, reason_variants, similar_items
from millwright.plans.models import (
    item_model,
    order_outlook,
    reason_model,
    topics,
    word_usage,
)
from millwright.plans.purchases import catalogs, cleaning, mentions, retagging
from millwright.plans.quality import (
    history_checks,
    integrity,
    profile,
    repairs,
    text_checks,
)
from millwright.plans.reports import causes, dashboard, demand, orders, parts, timelines
from millwright.plans.reschedules import accounting, activities, history, reasons, star
from millwright.streaming import orders as live_orders
from millwright.streaming import purchases as live_purchases
from millwright.streaming import reschedules as live_reschedules

_JOB_FUNCTIONS = (
    database_jobs.database_source_extract,
    database_jobs.database_destination_reload,
    database_jobs.database_warehouse_refresh,
    database_jobs.database_catalog_publish,
    extracts.database_consistent_extract,
    bulk_export.warehouse_bulk_export,
    dump_ingest.history_dump_ingest,
    refresh.maintenance_full_run,
    accounting.reschedule_load_audit,
    accounting.rejected_reschedules,
    history.extract_reschedules,
    reasons.reason_modes,
    reasons.impute_reasons,
    reasons.impute_fallback_chain,
    reasons.impute_point_in_time,
    reasons.imputation_backtest,
    reasons.imputation_shift,
    activities.canonical_activities,
    star.reason_dimension,
    star.reschedule_star_load,
    catalogs.cleaning_yield,
    catalogs.purchase_catalog_load,
    catalogs.purchase_fact_load,
    cleaning.extract_purchase_pairs,
    cleaning.normalize_purchase_text,
    cleaning.expand_abbreviations,
    cleaning.standardize_reason,
    cleaning.standardize_item,
    cleaning.tag_purchase_pairs,
    mentions.all_concept_mentions,
    mentions.purchase_text_references,
    retagging.retag_with_extra_terms,
    held_reschedules.held_reschedule_release,
    impact.reschedule_fact_diff,
    impact.reason_id_remap,
    incremental_star.reschedule_fact_incremental,
    merging.history_apply_changes,
    snapshots.history_snapshot_changes,
    stable_ids.reason_dimension_upsert,
    stable_ids.purchase_catalog_upsert,
    versions.order_schedule_versions,
    history_checks.unmoved_reschedules,
    history_checks.order_lookup_reconciliation,
    history_checks.ambiguous_first_rows,
    history_checks.late_history_rows,
    integrity.warehouse_integrity_check,
    profile.source_column_profile,
    repairs.stock_number_items,
    repairs.swapped_purchase_texts,
    repairs.misfiled_orders,
    text_checks.text_discard_causes,
    text_checks.unmatched_token_ranking,
    text_checks.emerging_purchase_words,
    text_checks.vocabulary_coverage,
    text_checks.near_miss_terms,
    text_checks.tagger_accuracy,
    causes.delay_by_reason,
    causes.reason_pareto,
    causes.reason_transitions,
    dashboard.approx_rescheduled_orders,
    dashboard.approx_slip_quantiles,
    dashboard.approx_frequent_reasons,
    demand.reason_item_matrix,
    demand.item_monthly_demand,
    demand.frequent_item_sets,
    orders.order_reschedule_summary,
    orders.site_month_reschedule_rate,
    orders.top_rescheduled_equipment,
    orders.postponed_backlog,
    parts.purchase_before_reschedule,
    parts.item_reschedule_impact,
    parts.repeat_item_purchases,
    timelines.order_plan_as_of,
    timelines.order_completion_curve,
    timelines.repairs_while_postponed,
    linked_orders.linked_order_groups,
    reason_variants.reason_variant_clusters,
    similar_items.similar_item_texts,
    item_model.learned_item_classifier,
    order_outlook.reschedule_risk_model,
    order_outlook.order_slip_model,
    reason_model.learned_reason_imputation,
    topics.unmatched_text_topics,
    word_usage.term_synonym_suggestions,
    live_orders.stream_order_current_state,
    live_orders.stream_intake_quality,
    live_purchases.stream_tag_purchases,
    live_purchases.stream_review_queue,
    live_reschedules.stream_reschedule_numbering,
    live_reschedules.stream_reason_modes,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in _JOB_FUNCTIONS
}
