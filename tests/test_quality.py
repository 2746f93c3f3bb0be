"""Single checks return their violating rows; graded results count them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from earshot.operators import quality
from earshot.plans import jobs


def test_violation_rows(spark):
    # Made-up rows with one violation of each kind.
    df = spark.createDataFrame(
        [("a", "play", 10), ("a", "PLAY", -1), (None, "seek", None), ("b", "error", 5)],
        "k string, t string, d int",
    )
    parent = spark.createDataFrame([("a",)], "k string")
    assert quality.check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    assert sorted(tuple(r) for r in quality.check_accepted_values(df, "t").collect()) == [("PLAY", 1), ("error", 1)]
    assert quality.check_expression(df, F.col("d") > 0).count() == 1
    assert [r.k for r in quality.check_relationship(df, "k", parent).collect()] == ["b"]


def test_graded_counts_and_warning_threshold(spark):
    rows = [(f"s{i}", "u", "e", -0.5) for i in range(99)] + [("dup", "u", "e", 1.0), ("dup", "x", "e", 60.0)]
    fact = spark.createDataFrame(rows, "session_key string, user_id string, episode_id string, listen_through_rate double")
    users = spark.createDataFrame([("u",)], "user_id string")
    episodes = spark.createDataFrame([("e",)], "episode_id string")
    res = {r.check_name: (r.failures, r.status) for r in quality.evaluate(
        "fact_listening_sessions", fact, quality.FACT_CHECKS,
        parents={"user_id": users, "episode_id": episodes}).collect()}
    assert res["non_negative:listen_through_rate"] == (99, "pass")
    assert res["unique:session_key"] == (1, "fail")
    assert res["relationship:user_id"] == (1, "fail")
    assert res["relationship:episode_id"] == (0, "pass")
    assert res["at_most_50:listen_through_rate"] == (1, "fail")
    more = fact.unionByName(spark.createDataFrame([("s100", "u", "e", -1.0)], fact.schema))
    res = {r.check_name: r.status for r in quality.evaluate(
        "fact_listening_sessions", more, quality.FACT_CHECKS,
        parents={"user_id": users, "episode_id": episodes}).collect()}
    assert res["non_negative:listen_through_rate"] == "warn"


def test_checks_on_empty_relations_pass(spark):
    empty = spark.createDataFrame([], "event_type string, user_id string, episode_id string, "
                                      "event_timestamp timestamp, duration_seconds int")
    res = quality.evaluate("stg_events", empty, quality.STG_EVENTS_CHECKS, dt.datetime(2024, 5, 2))
    assert {(r.failures, r.status) for r in res.collect()} == {(0, "pass")}


def test_power_user_report_on_an_empty_mart_keeps_its_summary_rows(spark):
    from earshot.operators import reports

    empty = spark.createDataFrame([], "user_id string, session_date date, is_power_user_day int")
    rows = [tuple(r) for r in reports.power_users_analysis(empty).collect()]
    assert rows == [("Power User Days", None, 0, None), ("Summary Statistics", None, 0, None)]


def test_length_profile_of_an_empty_catalogue(spark):
    from earshot.operators import profiles

    empty = spark.createDataFrame([], "duration_seconds int")
    assert tuple(profiles.episode_length_profile(empty).first()) == (0, None, None, None, None, None)


def test_enriched_events_are_counted_before_they_meet_the_catalogue(spark, sf0001):
    m = jobs.model_for(spark, sf0001)
    kinds = quality.enriched_kinds(m.distinct_events, m.stg_episodes)
    assert kinds.count() < m.distinct_events.count()
    results = lambda df: sorted(map(tuple, quality.counts("int_events_enriched", df).collect()))
    assert results(kinds) == results(m.events_enriched)
