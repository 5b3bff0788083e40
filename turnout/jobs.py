"""Registry of jobs by name. A job takes a SparkSession and a source, and returns a DataFrame."""

from turnout.audits import (
    coding,
    feature_rules,
    feed,
    history,
    positions,
    privacy,
    repairs,
    warehouse,
)
from turnout.models import importance, odds, patterns, provider_effects, risk, segments
from turnout.plans import (
    appointments,
    attendance,
    changes,
    conditions,
    features,
    identity,
    incremental,
    insurance,
    lookback,
    patients,
    places,
    profile,
    providers,
    refresh,
)
from turnout.reports import (
    clinics,
    factors,
    outreach,
    redundancy,
    sequences,
    vocabulary,
)
from turnout.streaming import arrivals, per_patient

_JOBS = (
    features.appointment_features,
    refresh.feature_table_refresh,
    refresh.feature_table_with_keys,
    changes.feature_refresh_diff,
    appointments.base_appointments,
    appointments.calendar_features,
    appointments.reason_flags,
    attendance.attendance_history,
    attendance.prior_rate_bands,
    profile.patient_profile,
    patients.patient_demographics,
    patients.patient_income_band,
    patients.age_and_own_provider,
    providers.provider_features,
    places.clinic_coordinates,
    places.travel_distance_band,
    places.nearest_clinic,
    insurance.insurance_as_of,
    insurance.coverage_spells,
    conditions.condition_code_dictionary,
    conditions.event_conditions,
    conditions.chart_conditions,
    conditions.merged_conditions,
    conditions.point_in_time_conditions,
    conditions.recent_pregnancy,
    lookback.history_at_booking,
    lookback.upcoming_appointment_history,
    lookback.provider_clinic_prior_rates,
    identity.identity_clusters,
    identity.person_level_history,
    incremental.attendance_summary_upsert,
    incremental.late_history_backfill,
    warehouse.source_schema_check,
    warehouse.unmatched_references,
    warehouse.lookup_key_conflicts,
    warehouse.lookup_key_gaps,
    feed.appointment_attrition,
    feed.outcome_indicator_audit,
    feed.late_arrival_profile,
    feature_rules.insurance_conflicts,
    feature_rules.last_rate_band_audit,
    feature_rules.condition_source_agreement,
    feature_rules.diagnosis_leakage,
    coding.demographic_spellings,
    coding.condition_code_near_misses,
    history.tied_last_outcomes,
    history.history_before_window,
    positions.clinic_position_check,
    repairs.demographic_corrections,
    repairs.diagnosis_corrections,
    repairs.settled_clinic_positions,
    repairs.repair_impact,
    vocabulary.specialty_frequencies,
    vocabulary.no_show_rate_by_reason,
    vocabulary.reason_rule_gaps,
    vocabulary.approx_frequent_reason_words,
    sequences.no_show_persistence_by_gap,
    sequences.outcome_transitions,
    sequences.no_show_streaks,
    sequences.return_after_miss,
    clinics.attendance_by_slot,
    clinics.clinic_monthly_trend,
    clinics.approx_distinct_patients,
    clinics.approx_wait_quantiles,
    factors.feature_level_outcome_rates,
    redundancy.feature_redundancy,
    privacy.reidentification_risk,
    factors.calendar_feature_drift,
    factors.no_show_by_insurance_and_age,
    factors.no_show_by_distance,
    factors.no_show_by_demographics,
    factors.no_show_by_condition,
    outreach.top_no_show_patients,
    outreach.lapsed_chronic_patients,
    outreach.continuity_of_care,
    arrivals.stream_labelled_appointments,
    arrivals.stream_clinic_daily_outcomes,
    arrivals.stream_insurance_mix,
    per_patient.stream_patient_attendance,
    per_patient.stream_visit_episodes,
    per_patient.stream_condition_registry,
    risk.no_show_classifier,
    risk.no_show_calibration,
    risk.outcome_classifier,
    risk.clinic_no_show_forecast,
    risk.reminder_call_list,
    importance.feature_group_importance,
    patterns.no_show_risk_patterns,
    odds.no_show_odds_ratios,
    provider_effects.adjusted_provider_rates,
    segments.attendance_segments,
)

JOBS = {job.__name__: job for job in _JOBS}
