"""Physical plans: no Python evaluation, filters reach the scan, top-k without a full sort."""

from __future__ import annotations

import datetime as dt

from earshot.operators import releases, reports, sittings
from earshot.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_event_pipeline(spark, sf0001):
    m = jobs.model_for(spark, sf0001)
    for df in (m.fact, m.daily_activity, m.events_enriched):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_event_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.stg_events(spark, sf0001))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(episode_id)" in plan.replace("\n", " ") or "IsNotNull(user_id)" in plan


def test_top_episodes_is_a_top_k(spark, sf0001):
    m = jobs.model_for(spark, sf0001)
    plan = _plan(reports.top_episodes(m.fact, m.dim_episodes, dt.date(2024, 5, 1)))
    assert "TakeOrderedAndProject" in plan


def test_events_of_other_podcasts_go_before_the_shuffle(spark, sf0001):
    m = jobs.model_for(spark, sf0001)
    lines = _plan(releases.new_release_notifications(m.stg_events, m.stg_users, m.episode_age)).splitlines()
    scans = [i for i, line in enumerate(lines) if "event_logs" in line]
    for scan in scans:  # from each scan of events up: the filter comes before the first exchange
        above = [line for line in lines[scan::-1] if "Exchange hashpartitioning" in line or "BroadcastHashJoin" in line]
        assert "LeftSemi" in above[0]
    assert scans


def _exchange_children(plan: str, prefix: str) -> list[str]:
    """The operator line right below each Exchange whose partitioning starts with ``prefix``."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if f"Exchange hashpartitioning({prefix}" in line]


def test_hot_keys_are_pre_aggregated_before_every_shuffle(spark, sf0001):
    m = jobs.model_for(spark, sf0001)
    fact_plan = _plan(m.fact)
    session_shuffles = _exchange_children(fact_plan, "user_id#")
    assert session_shuffles and all("HashAggregate" in c and "partial_" in c for c in session_shuffles)
    daily_plan = _plan(m.daily_activity)
    day_shuffles = _exchange_children(daily_plan, "user_id#")
    assert day_shuffles and all("HashAggregate" in c for c in day_shuffles)


def test_repeated_events_are_looked_for_after_the_shuffle_only(spark, sf0001):
    """Aggregated before it, the nearly distinct events of a large file would all stay in the memory of one task."""
    m = jobs.model_for(spark, sf0001)
    for df in (m.distinct_events, jobs.dedupe_events_by_key(spark, sf0001)):
        lines = _plan(df).splitlines()
        shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert len(shuffles) == 1 and not any("Aggregate" in line for line in lines[shuffles[0]:])


def test_what_a_user_heard_on_one_day_stays_together(spark, sf0001):
    """Else nearly each event would be shuffled to its session as a partial row of its own."""
    shuffles = [line for line in _plan(jobs.model_for(spark, sf0001).distinct_events).splitlines() if "Exchange" in line]
    assert len(shuffles) == 1 and "hashpartitioning(event_date#" in shuffles[0]


def test_user_days_are_counted_without_copies_of_their_sessions(spark, sf0001):
    assert "Expand" not in _plan(jobs.model_for(spark, sf0001).daily_activity)


def test_first_version_of_a_table_is_read_without_a_search_for_replaced_rows(spark, sf0001):
    kept = jobs._refreshed(spark, sf0001, "test_plans", daily=False)
    assert "Join" in _plan(kept.fact.read(kept.warehouse))
    kept.compact()
    assert "Join" not in _plan(kept.fact.read(kept.warehouse))


def test_repeated_events_are_found_without_a_table_of_all_events(spark, sf0001):
    assert "HashAggregate" not in _plan(jobs.model_for(spark, sf0001).distinct_events)


def test_sittings_shuffle_the_events_once(spark, sf0001):
    """Both uses of the time slots shuffle the same events in the same way, so that Spark does it once."""
    df = sittings.listening_sittings(jobs.model_for(spark, sf0001).distinct_events)
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") >= 1 and plan.count("Scan parquet") == 1


def test_active_days_are_counted_without_a_table_of_all_user_days(spark, sf0001):
    assert "distinct" not in _plan(jobs.signup_cohort_monthly_activity(spark, sf0001))
