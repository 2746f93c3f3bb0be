"""Approximate statistics stay inside their stated error bounds (checked against exact values)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from earshot.operators import approx
from earshot.plans import jobs


def test_unique_listeners_estimate(spark, sf0001):
    est = jobs.approx_unique_listeners_per_episode(spark, sf0001)
    exact = jobs.stg_events(spark, sf0001).groupBy("episode_id").agg(
        F.count_distinct("user_id").alias("target"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, "episode_id").collect()
    assert rows and all(r.events == r.n for r in rows)
    for r in rows:
        if r.target <= 100:
            assert abs(r.unique_listeners_estimate - r.target) <= 2
        else:
            assert abs(r.unique_listeners_estimate - r.target) / r.target <= 0.15


def test_small_listener_counts_are_within_two(spark):
    # Made-up events: 3000 episodes with 50 to 100 listeners each, every listener twice.
    events = spark.range(3000).select(
        F.col("id").cast("string").alias("episode_id"),
        F.explode(F.expr("sequence(1L, 50 + id % 51)")).alias("n"))
    events = events.withColumn("user_id", F.concat_ws("-", "episode_id", "n"))
    rows = approx.approx_unique_listeners_per_episode(events.union(events)).collect()
    assert len(rows) == 3000
    assert all(abs(r.unique_listeners_estimate - (50 + int(r.episode_id) % 51)) <= 2 for r in rows)


def test_daily_active_users_estimate(spark, sf0001):
    est = jobs.approx_daily_active_users(spark, sf0001)
    exact = jobs.stg_events(spark, sf0001).filter(F.col("event_timestamp").isNotNull()).groupBy(
        F.to_date("event_timestamp").alias("event_date")).agg(F.count_distinct("user_id").alias("target"))
    rows = est.join(exact, "event_date").collect()
    errors = sorted(abs(r.active_users_estimate - r.target) / r.target for r in rows)
    assert errors[-1] <= 0.15 and errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_quartiles_are_within_rank_tolerance(spark, sf0001):
    lengths = sorted(r.duration_seconds for r in jobs.build_dim_episodes(spark, sf0001).collect()
                     if r.duration_seconds is not None)
    n = len(lengths)
    row = jobs.approx_episode_length_quartiles(spark, sf0001).first()
    assert row.episodes == n
    tol = max(1, 0.01 * n)
    for p, value in ((0.25, row.q1_minutes), (0.5, row.median_minutes), (0.75, row.q3_minutes)):
        ok = [round(lengths[r - 1] / 60 + 1e-12, 1) for r in range(1, n + 1) if abs(r - p * n) <= tol]
        assert value in ok


def test_rate_quartiles_are_actual_rates(spark, sf0001):
    fact = jobs.build_fact_listening_sessions(spark, sf0001).filter(F.col("podcast_id").isNotNull())
    rates = {}
    for r in fact.select("podcast_id", "listen_through_rate").collect():
        rates.setdefault(r.podcast_id, []).append(r.listen_through_rate)
    for row in jobs.approx_listen_rate_quantiles_by_podcast(spark, sf0001).collect():
        values = sorted(rates[row.podcast_id])
        n = len(values)
        assert row.sessions == n
        tol = max(1, 0.01 * n)
        for p, got in ((0.25, row.q1_rate), (0.5, row.median_rate), (0.75, row.q3_rate)):
            assert got in [values[r - 1] for r in range(1, n + 1) if abs(r - p * n) <= tol]


def test_unique_listeners_estimate_on_dirty_copy(spark, data_dir):
    odd = f"{data_dir}/odd"
    if not os.path.exists(f"{odd}/event_logs.parquet"):
        pytest.skip("no dirty copy of the tables")
    est = jobs.approx_unique_listeners_per_episode(spark, odd)
    exact = jobs.stg_events(spark, odd).groupBy("episode_id").agg(F.count_distinct("user_id").alias("target"))
    rows = est.join(exact, "episode_id").collect()
    assert len(rows) == est.count()
    small = [r for r in rows if r.target <= 100]
    assert all(abs(r.unique_listeners_estimate - r.target) <= 2 for r in small)
    big = sorted(abs(r.unique_listeners_estimate - r.target) / r.target for r in rows if r.target > 100)
    assert not big or (big[-1] <= 0.15 and big[int(0.95 * (len(big) - 1))] <= 0.05)
