"""Each job against its DuckDB statement on the given tables (multiset of rows, same columns)."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from earshot.plans import duckdb_sql as sql
from earshot.plans import jobs

CASES = {
    "top_episodes_past_7_days": (jobs.top_episodes_past_7_days, sql.TOP_EPISODES_PAST_7_DAYS_SQL),
    "stg_events": (jobs.stg_events, sql.STG_EVENTS_SQL),
    "stg_users": (jobs.stg_users, sql.STG_USERS_SQL),
    "stg_episodes": (jobs.stg_episodes, sql.STG_EPISODES_SQL),
    "clean_events_parsed": (jobs.clean_events_parsed, sql.CLEAN_EVENTS_PARSED_SQL),
    "events_enriched": (jobs.events_enriched, sql.EVENTS_ENRICHED_SQL),
    "dedupe_events_by_key": (jobs.dedupe_events_by_key, sql.DEDUPE_EVENTS_BY_KEY_SQL),
    "session_metrics": (jobs.session_metrics, sql.SESSION_METRICS_SQL),
    "daily_session_metrics": (jobs.daily_session_metrics, sql.DAILY_SESSION_METRICS_SQL),
    "build_dim_users": (jobs.build_dim_users, sql.DIM_USERS_SQL),
    "build_dim_episodes": (jobs.build_dim_episodes, sql.DIM_EPISODES_SQL),
    "build_fact_listening_sessions": (jobs.build_fact_listening_sessions, sql.FACT_LISTENING_SESSIONS_SQL),
    "build_daily_user_activity": (jobs.build_daily_user_activity, sql.DAILY_USER_ACTIVITY_SQL),
    "fact_listening_sessions_daily": (jobs.fact_listening_sessions_daily, sql.FACT_LISTENING_SESSIONS_DAILY_SQL),
    "daily_user_activity_daily_grain": (jobs.daily_user_activity_daily_grain, sql.DAILY_USER_ACTIVITY_DAILY_GRAIN_SQL),
    "listen_through_rate_by_country": (jobs.listen_through_rate_by_country, sql.LISTEN_THROUGH_RATE_BY_COUNTRY_SQL),
    "power_users_analysis": (jobs.power_users_analysis, sql.POWER_USERS_ANALYSIS_SQL),
    "additional_insights": (jobs.additional_insights, sql.ADDITIONAL_INSIGHTS_SQL),
    "country_engagement": (jobs.country_engagement, sql.COUNTRY_ENGAGEMENT_SQL),
    "episode_performance_dashboard": (jobs.episode_performance_dashboard, sql.EPISODE_PERFORMANCE_DASHBOARD_SQL),
    "podcast_performance": (jobs.podcast_performance, sql.PODCAST_PERFORMANCE_SQL),
    "cohort_activity": (jobs.cohort_activity, sql.COHORT_ACTIVITY_SQL),
    "engagement_by_length": (jobs.engagement_by_length, sql.ENGAGEMENT_BY_LENGTH_SQL),
    "daily_listening_summary": (jobs.daily_listening_summary, sql.DAILY_LISTENING_SUMMARY_SQL),
    "episode_age": (jobs.episode_age, sql.EPISODE_AGE_SQL),
    "episode_age_engagement": (jobs.episode_age_engagement, sql.EPISODE_AGE_ENGAGEMENT_SQL),
    "country_cohort_engagement": (jobs.country_cohort_engagement, sql.COUNTRY_COHORT_ENGAGEMENT_SQL),
    "user_listening_summary": (jobs.user_listening_summary, sql.USER_LISTENING_SUMMARY_SQL),
    "podcast_daily_listeners": (jobs.podcast_daily_listeners, sql.PODCAST_DAILY_LISTENERS_SQL),
    "completion_funnel_by_episode": (jobs.completion_funnel_by_episode, sql.COMPLETION_FUNNEL_BY_EPISODE_SQL),
    "engagement_level_distribution": (jobs.engagement_level_distribution, sql.ENGAGEMENT_LEVEL_DISTRIBUTION_SQL),
    "weekly_active_listeners": (jobs.weekly_active_listeners, sql.WEEKLY_ACTIVE_LISTENERS_SQL),
    "signup_cohort_monthly_activity": (jobs.signup_cohort_monthly_activity, sql.SIGNUP_COHORT_MONTHLY_ACTIVITY_SQL),
    "top_podcasts_by_country": (jobs.top_podcasts_by_country, sql.TOP_PODCASTS_BY_COUNTRY_SQL),
    "power_user_streaks": (jobs.power_user_streaks, sql.POWER_USER_STREAKS_SQL),
    "listening_hour_profile": (jobs.listening_hour_profile, sql.LISTENING_HOUR_PROFILE_SQL),
    "listen_through_rate_histogram": (jobs.listen_through_rate_histogram, sql.LISTEN_THROUGH_RATE_HISTOGRAM_SQL),
    "event_type_mix": (jobs.event_type_mix, sql.EVENT_TYPE_MIX_SQL),
    "episode_length_profile": (jobs.episode_length_profile, sql.EPISODE_LENGTH_PROFILE_SQL),
    "raw_event_profile": (jobs.raw_event_profile, sql.RAW_EVENT_PROFILE_SQL),
    "unknown_ids_report": (jobs.unknown_ids_report, sql.UNKNOWN_IDS_REPORT_SQL),
    "orphan_sessions": (jobs.orphan_sessions, sql.ORPHAN_SESSIONS_SQL),
    "future_events": (jobs.future_events, sql.FUTURE_EVENTS_SQL),
    "implausible_listen_rates": (jobs.implausible_listen_rates, sql.IMPLAUSIBLE_LISTEN_RATES_SQL),
    "source_freshness": (jobs.source_freshness, sql.SOURCE_FRESHNESS_SQL),
    "listen_time_reconciliation": (jobs.listen_time_reconciliation, sql.LISTEN_TIME_RECONCILIATION_SQL),
    "late_event_report": (jobs.late_event_report, sql.LATE_EVENT_REPORT_SQL),
    "merge_event_deliveries": (jobs.merge_event_deliveries, sql.MERGE_EVENT_DELIVERIES_SQL),
    "refresh_sessions_incremental": (jobs.refresh_sessions_incremental, sql.REFRESH_SESSIONS_INCREMENTAL_SQL),
    "refresh_daily_activity_incremental": (jobs.refresh_daily_activity_incremental,
                                           sql.REFRESH_DAILY_ACTIVITY_INCREMENTAL_SQL),
    "backfill_session_dates": (jobs.backfill_session_dates, sql.BACKFILL_SESSION_DATES_SQL),
    "stream_clean_events": (jobs.stream_clean_events, sql.STREAM_CLEAN_EVENTS_SQL),
    "stream_session_metrics": (jobs.stream_session_metrics, sql.SESSION_METRICS_SQL),
    "stream_daily_user_activity": (jobs.stream_daily_user_activity, sql.DAILY_USER_ACTIVITY_SQL),
    "stream_event_counts_per_window": (jobs.stream_event_counts_per_window, sql.STREAM_EVENT_COUNTS_PER_WINDOW_SQL),
    "stream_quality_counts": (jobs.stream_quality_counts, sql.STREAM_QUALITY_COUNTS_SQL),
    "stream_future_event_alerts": (jobs.stream_future_event_alerts, sql.FUTURE_EVENTS_SQL),
    "episode_completion_latency": (jobs.episode_completion_latency, sql.EPISODE_COMPLETION_LATENCY_SQL),
    "resumed_listening_share": (jobs.resumed_listening_share, sql.RESUMED_LISTENING_SHARE_SQL),
    "check_staging_quality": (jobs.check_staging_quality, sql.CHECK_STAGING_QUALITY_SQL),
    "check_intermediate_quality": (jobs.check_intermediate_quality, sql.CHECK_INTERMEDIATE_QUALITY_SQL),
    "check_mart_quality": (jobs.check_mart_quality, sql.CHECK_MART_QUALITY_SQL),
    "run_quality_checks": (jobs.run_quality_checks, sql.RUN_QUALITY_CHECKS_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, sql.DUPLICATE_KEY_REPORT_SQL),
    "ingest_raw_events": (jobs.ingest_raw_events, sql.INGEST_RAW_EVENTS_SQL),
    "quarantine_invalid_events": (jobs.quarantine_invalid_events, sql.QUARANTINE_INVALID_EVENTS_SQL),
    "build_marts": (jobs.build_marts, sql.BUILD_MARTS_SQL),
    "related_episodes": (jobs.related_episodes, sql.RELATED_EPISODES_SQL),
    "recommend_episodes": (jobs.recommend_episodes, sql.RECOMMEND_EPISODES_SQL),
    "new_release_notifications": (jobs.new_release_notifications, sql.NEW_RELEASE_NOTIFICATIONS_SQL),
    "episode_chart_history": (jobs.episode_chart_history, sql.EPISODE_CHART_HISTORY_SQL),
    "refresh_reports": (jobs.refresh_reports, sql.REFRESH_REPORTS_SQL),
    "process_event_delivery": (jobs.process_event_delivery, sql.PROCESS_EVENT_DELIVERY_SQL),
    "refresh_quality_checks": (jobs.refresh_quality_checks, sql.REFRESH_QUALITY_CHECKS_SQL),
    "build_episode_search_index": (jobs.build_episode_search_index, sql.EPISODE_SEARCH_INDEX_SQL),
    "build_listening_sittings": (jobs.build_listening_sittings, sql.LISTENING_SITTINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_at_smallest_scale(spark, sf0001, name):
    job, statement = CASES[name]
    df = job(spark, sf0001)
    cols, expected = duckdb_rows(sf0001, statement)
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


ODD_CASES = ["build_fact_listening_sessions", "build_daily_user_activity", "listen_through_rate_by_country",
             "additional_insights", "refresh_daily_activity_incremental", "unknown_ids_report"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_dirty_copy(spark, data_dir, name):
    odd = f"{data_dir}/odd"
    if not os.path.exists(f"{odd}/event_logs.parquet"):
        pytest.skip("no dirty copy of the tables")
    job, statement = CASES[name]
    df = job(spark, odd)
    cols, expected = duckdb_rows(odd, statement)
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
