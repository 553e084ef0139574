"""Every named query of the library, by name.

Each value takes ``(spark, folder)``, where ``folder`` holds the case tables
as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from docketflow.plans import (bus_reports, dashboard, investigations, loading, merging, prediction, quality, snapshot,
                              staging_reports, streams, upkeep, workflow_reports)


def all_queries() -> dict:
    return {
        # merge and snapshots
        "cases_by_current_state": merging.cases_by_current_state,
        "merge_staging_into_master": merging.merge_staging_into_master,
        "normalize_master_histories": merging.normalize_master_histories,
        "replay_master_as_of": merging.replay_master_as_of,
        "merge_impact": merging.merge_impact,
        "latest_state": snapshot.latest_state,
        "latest_amount": snapshot.latest_amount,
        "case_snapshot": snapshot.case_snapshot,
        "case_snapshot_as_of": snapshot.case_snapshot_as_of,
        "unnest_state_history": snapshot.unnest_state_history,
        "unnest_amount_history": snapshot.unnest_amount_history,
        # workflow and lifecycle
        "case_status": workflow_reports.case_status,
        "next_steps": workflow_reports.next_steps,
        "transition_audit": workflow_reports.transition_audit,
        "branch_rates": workflow_reports.branch_rates,
        "expected_remaining_steps": workflow_reports.expected_remaining_steps,
        "reachable_states": workflow_reports.reachable_states,
        "court_monthly_intake": workflow_reports.court_monthly_intake,
        "court_monthly_closures": workflow_reports.court_monthly_closures,
        "court_clearance_rate": workflow_reports.court_clearance_rate,
        "court_backlog_by_month_end": workflow_reports.court_backlog_by_month_end,
        "daily_backlog": workflow_reports.daily_backlog,
        "stalled_cases": workflow_reports.stalled_cases,
        "open_case_ages": workflow_reports.open_case_ages,
        "transition_counts": workflow_reports.transition_counts,
        "path_variants": workflow_reports.path_variants,
        "state_counts_by_month_end": workflow_reports.state_counts_by_month_end,
        "claim_exposure_by_month_end": workflow_reports.claim_exposure_by_month_end,
        "procedure_mismatches": workflow_reports.procedure_mismatches,
        "step_durations": workflow_reports.step_durations,
        "state_dwell_quantiles": workflow_reports.state_dwell_quantiles,
        "amount_audit": workflow_reports.amount_audit,
        "appeals_by_court": workflow_reports.appeals_by_court,
        "amount_reduction_by_court": workflow_reports.amount_reduction_by_court,
        # dashboard
        "cases_by_procedure": dashboard.cases_by_procedure,
        "frequent_states": dashboard.frequent_states,
        "court_workload": dashboard.court_workload,
        "state_timeline": dashboard.state_timeline,
        "state_progression": dashboard.state_progression,
        "step_evolution": dashboard.step_evolution,
        "case_kpis": dashboard.case_kpis,
        "court_state_matrix": dashboard.court_state_matrix,
        "amount_quantiles_by_procedure": dashboard.amount_quantiles_by_procedure,
        "dashboard_refresh": dashboard.dashboard_refresh,
        "dashboard_changes": dashboard.dashboard_changes,
        # data quality
        "master_quality_report": quality.master_quality_report,
        "duplicate_master_refs": quality.duplicate_master_refs,
        "conflicting_entries": quality.conflicting_entries,
        # staging log
        "staged_redeliveries": staging_reports.staged_redeliveries,
        "orphan_staged_updates": staging_reports.orphan_staged_updates,
        "busiest_cases": staging_reports.busiest_cases,
        "ingestion_lag_stats": staging_reports.ingestion_lag_stats,
        "ingestion_lag_quantiles": staging_reports.ingestion_lag_quantiles,
        "late_updates": staging_reports.late_updates,
        "changed_cases_since": staging_reports.changed_cases_since,
        "approx_distinct_cases_per_day": staging_reports.approx_distinct_cases_per_day,
        # bus messages
        "classify_messages": bus_reports.classify_messages,
        "reject_counts_by_reason": bus_reports.reject_counts_by_reason,
        "redelivered_messages": bus_reports.redelivered_messages,
        "backfill_staging_from_archive": bus_reports.backfill_staging_from_archive,
        "publish_case_events": bus_reports.publish_case_events,
        "simulate_next_events": bus_reports.simulate_next_events,
        "load_new_cases": loading.load_new_cases,
        "load_cases_and_merge": loading.load_cases_and_merge,
        # upkeep of master
        "case_history_lookup": upkeep.case_history_lookup,
        "consolidate_duplicate_cases": upkeep.consolidate_duplicate_cases,
        "standardize_case_texts": upkeep.standardize_case_texts,
        "master_change_feed": upkeep.master_change_feed,
        "reconcile_messages_with_staging": upkeep.reconcile_messages_with_staging,
        "refresh_master_from_messages": upkeep.refresh_master_from_messages,
        # investigations
        "suggest_refs_for_orphans": investigations.suggest_refs_for_orphans,
        "align_cases_to_workflow": investigations.align_cases_to_workflow,
        "entry_provenance": investigations.entry_provenance,
        "case_versions": investigations.case_versions,
        "step_survival": investigations.step_survival,
        "branch_rate_changes": investigations.branch_rate_changes,
        "message_key_catalogue": investigations.message_key_catalogue,
        "recover_rejected_messages": investigations.recover_rejected_messages,
        # streaming
        "ingest_messages_to_staging": streams.ingest_messages_to_staging,
        "scheduled_merge_stream": streams.scheduled_merge_stream,
        "merge_trigger_log": streams.merge_trigger_log,
        "archive_raw_messages": streams.archive_raw_messages,
        "streaming_latest_state": streams.streaming_latest_state,
        "streaming_step_counts": streams.streaming_step_counts,
        "reject_rate_by_hour_stream": streams.reject_rate_by_hour_stream,
        "live_court_activity": streams.live_court_activity,
        "bus_outages": streams.bus_outages,
        # prediction and anomalies
        "predict_case_duration": prediction.predict_case_duration,
        "duration_model_cv": prediction.duration_model_cv,
        "timeline_anomalies": prediction.timeline_anomalies,
    }
