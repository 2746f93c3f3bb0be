"""End-to-end jobs on the hand-checked delivery of ``worked_example``."""

from __future__ import annotations

import datetime as dt

import pytest

from earshot.operators.quality import QualityCheckFailed
from earshot.plans import jobs
from worked_example import write_delivery


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    return write_delivery(spark, str(tmp_path_factory.mktemp("worked")))


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_staging_counts(spark, delivery):
    assert jobs.stg_events(spark, delivery).count() == 10
    assert jobs.clean_events_parsed(spark, delivery).count() == 9
    assert jobs.events_enriched(spark, delivery).count() == 9
    assert jobs.dedupe_events_by_key(spark, delivery).count() == 8


def test_lifetime_sessions(spark, delivery):
    fact = jobs.build_fact_listening_sessions(spark, delivery)
    got = _rows(fact, "user_id", "episode_id", "session_date", "session_duration_seconds", "total_listen_duration",
                "completed_episode", "listen_through_rate", "engagement_score")
    assert got == sorted([
        ("u1", "e1", dt.date(2024, 4, 24), 86400, 2700, 1, 1.125, 32.7),
        ("u1", "e2", dt.date(2024, 4, 24), 0, 0, 0, 0.0, 1.0),
        ("u1", "e3", dt.date(2024, 4, 24), 0, 120, 0, 0.0, 1.7),
        ("u2", "e2", dt.date(2024, 4, 23), 2, 600, 1, 1.0, 7.9),
        ("u3", "e1", None, None, 60, 0, 0.025, 1.0),
        ("u9", "e2", dt.date(2024, 5, 1), 0, 300, 1, 0.5, 4.1),
    ], key=repr)


def test_daily_grain_sessions(spark, delivery):
    assert jobs.daily_session_metrics(spark, delivery).count() == 8


def test_dimensions(spark, delivery):
    users = _rows(jobs.build_dim_users(spark, delivery), "user_id", "days_since_signup", "user_cohort")
    assert users == sorted([("u1", 90, "Recent (0-3 months)"), ("u2", 91, "Growing (3-6 months)"),
                            ("u3", None, "Unknown")], key=repr)
    episodes = _rows(jobs.build_dim_episodes(spark, delivery), "episode_id", "title", "release_date_str",
                     "duration_seconds", "duration_category")
    assert episodes == sorted([("e1", "Pilot", "2024-04-17", 2400, "Medium (40-60 min)"),
                               ("e2", "Second", "2024-04-16", 600, "Short (< 40 min)"),
                               ("e3", "Third", None, None, "Unknown")], key=repr)
    ages = _rows(jobs.episode_age(spark, delivery), "episode_id", "episode_age_category")
    assert ages == [("e1", "Fresh (0-2 weeks)"), ("e2", "Current (2-8 weeks)"), ("e3", "Unknown")]


def test_daily_activity(spark, delivery):
    got = _rows(jobs.build_daily_user_activity(spark, delivery), "user_id", "session_date", "country",
                "episodes_listened", "podcasts_listened", "total_daily_listen_minutes", "daily_engagement_score",
                "is_power_user_day", "daily_engagement_level")
    assert got == sorted([
        ("u1", dt.date(2024, 4, 24), "DE", 3, 2, 47.0, 35.4, 1, "High"),
        ("u2", dt.date(2024, 4, 23), "DE", 1, 1, 10.0, 7.9, 0, "Low"),
        ("u3", None, "US", 1, 1, 1.0, 1.0, 0, "Minimal"),
        ("u9", dt.date(2024, 5, 1), None, 1, 1, 5.0, 4.1, 0, "Minimal"),
    ], key=repr)


def test_top_episodes_window_counts_sessions_by_first_date(spark, delivery):
    got = [tuple(r) for r in jobs.top_episodes_past_7_days(spark, delivery).collect()]
    assert got == [("e1", "Pilot", "p1", 1, 1, 1.125), ("e2", "Second", "p1", 1, 1, 0.5)]


def test_country_rates(spark, delivery):
    got = [tuple(r) for r in jobs.listen_through_rate_by_country(spark, delivery).collect()]
    assert got == [("DE", 4, 2, 3, 57.0, 0.5313, 0.95), ("US", 1, 1, 1, 1.0, 0.025, 0.025)]


def test_power_users(spark, delivery):
    got = [tuple(r) for r in jobs.power_users_analysis(spark, delivery).collect()]
    assert got == [("Daily Power User Counts", dt.date(2024, 4, 24), 1, None), ("Power User Days", None, 1, 25.0),
                   ("Summary Statistics", None, 1, 25.0)]


def test_engagement_by_length_and_podcasts(spark, delivery):
    got = _rows(jobs.engagement_by_length(spark, delivery), "duration_category", "total_sessions",
                "avg_listen_through_rate", "completion_rate_pct")
    assert got == [("Medium (40-60 min)", 2, 0.575, 50.0), ("Short (< 40 min)", 3, 0.5, 66.67), ("Unknown", 1, 0.0, 0.0)]
    assert jobs.podcast_performance(spark, delivery).count() == 0


def test_quality_run_has_ten_failing_checks(spark, delivery):
    with pytest.warns(QualityCheckFailed, match="10 failing checks"):
        results = jobs.run_quality_checks(spark, delivery)
    rows = {(r.relation, r.check_name): (r.failures, r.status) for r in results.collect()}
    assert len(rows) == 45
    failing = {k for k, (n, s) in rows.items() if s == "fail"}
    assert len(failing) == 10
    assert all(rows[k][0] == 1 for k in failing)
    assert ("fact_listening_sessions", "relationship:user_id") in failing
    with pytest.warns(QualityCheckFailed, match="fact_listening_sessions"):
        one = jobs.run_quality_checks(spark, delivery, relation="fact_listening_sessions")
    assert {(r.check_name, r.failures) for r in one.collect()} == {(name, n) for (relation, name), (n, _) in rows.items() if relation == "fact_listening_sessions"}


def test_incremental_refresh_equals_rebuild(spark, delivery):
    refreshed = jobs.refresh_sessions_incremental(spark, delivery)
    rebuilt = jobs.model_for(spark, delivery, events="both").fact
    assert sorted(map(tuple, refreshed.collect()), key=repr) == sorted(map(tuple, rebuilt.collect()), key=repr)
    moved = {(r.user_id, r.episode_id): r.session_date for r in refreshed.collect()}
    assert moved[("u2", "e2")] == dt.date(2024, 4, 22)
    daily = jobs.refresh_daily_activity_incremental(spark, delivery)
    days = {(r.user_id, r.session_date) for r in daily.collect()}
    assert ("u2", dt.date(2024, 4, 23)) not in days and ("u2", dt.date(2024, 4, 22)) in days
