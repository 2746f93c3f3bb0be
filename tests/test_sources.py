"""Raw readers enforce the declared schemas; the mart build is repeatable."""

from __future__ import annotations

import pytest

from earshot.plans import jobs
from earshot.sources import raw


def test_missing_declared_column_fails(spark, tmp_path):
    path = str(tmp_path / "events.parquet")
    spark.createDataFrame([("play", "u1", "e1", "2024-01-01 00:00:00")],
                          "event_type string, user_id string, episode_id string, timestamp string").write.parquet(path)
    with pytest.raises(raw.MissingColumnError):
        raw.read_events(spark, path)


def test_extra_columns_are_ignored_and_values_kept_verbatim(spark, tmp_path):
    path = str(tmp_path / "events.parquet")
    rows = [(" play", "u1 ", "EP_1", "", None, "x"), (" play", "u1 ", "EP_1", "", None, "x")]
    spark.createDataFrame(rows, "event_type string, user_id string, episode_id string, timestamp string, "
                                "duration string, extra string").write.parquet(path)
    df = raw.read_events(spark, path)
    assert df.columns == list(raw.EVENT_COLUMNS)
    assert [tuple(r) for r in df.collect()] == [r[:5] for r in rows]


def test_csv_sources_read_as_text(spark, tmp_path):
    path = tmp_path / "users.csv"
    path.write_text("user_id,signup_date,country,unused\nu1,2024-01-01,DE,1\nu2,,us ,2\n")
    df = raw.read_users(spark, str(path), fmt="csv")
    assert [tuple(r) for r in df.orderBy("user_id").collect()] == [("u1", "2024-01-01", "DE"), ("u2", None, "us ")]


def test_ingest_keeps_every_row(spark, sf0001):
    stored = jobs.ingest_raw_events(spark, sf0001)
    source = raw.read_events(spark, f"{sf0001}/event_logs.parquet")
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0


def test_quarantine_splits_every_row(spark, sf0001):
    rejected = jobs.quarantine_invalid_events(spark, sf0001)
    total = raw.read_events(spark, f"{sf0001}/event_logs.parquet").count()
    assert rejected.count() + jobs.stg_events(spark, sf0001).count() == total
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {
        "missing_user", "missing_episode", "bad_event_type", "missing_timestamp"}


def test_build_marts_is_repeatable(spark, sf0001):
    first = {r.relation: r.row_count for r in jobs.build_marts(spark, sf0001).collect()}
    second = {r.relation: r.row_count for r in jobs.build_marts(spark, sf0001).collect()}
    assert first == second
    assert set(first) == {"dim_users", "dim_episodes", "fact_listening_sessions", "mart_daily_user_activity"}
    assert spark.table("session_metrics").count() == first["fact_listening_sessions"]
