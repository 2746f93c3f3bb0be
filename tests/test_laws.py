"""Stated laws of the pipeline, and a delivery dominated by one hot user."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from earshot.operators import sessions, staging
from earshot.plans import duckdb_sql as sql
from earshot.plans import jobs
from earshot.sources.raw import RawSources


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_grain_sums_to_lifetime(spark, sf0001):
    m = jobs.model_for(spark, sf0001)
    cols = ["play_events", "pause_events", "seek_events", "complete_events", "total_listen_duration"]
    life = m.session_metrics.groupBy("user_id", "episode_id", "episode_title", "podcast_id",
                                     "episode_total_duration").agg(*[F.sum(c).alias(c) for c in cols])
    day = m.daily_session_metrics.groupBy("user_id", "episode_id", "episode_title", "podcast_id",
                                          "episode_total_duration").agg(*[F.sum(c).alias(c) for c in cols])
    assert _sorted(life) == _sorted(day)


def test_accepted_plus_rejected_is_the_input(spark, sf0001):
    raw = RawSources(spark, sf0001).event_logs()
    accepted, rejected = staging.quarantine(raw)
    assert accepted.count() + rejected.count() == raw.count()
    assert sessions.dedupe_events_by_key(accepted).count() <= sessions.dedupe_events(accepted).count()


@pytest.fixture(scope="module")
def hot_delivery(tmp_path_factory):
    """Made-up delivery: user 'hot' sends a third of all events, with odd rows mixed in."""
    rng = random.Random(11)
    folder = tmp_path_factory.mktemp("hot")
    types = ["play", "pause", "seek", "complete"]
    rows = []
    for i in range(3000):
        user = "hot" if i % 3 == 0 else f"user_{rng.randint(1, 60)}"
        episode = f"ep_{rng.choice([1, 1, 1, 2, 3, rng.randint(1, 40)])}"
        day, sec = rng.randint(1, 28), rng.randint(0, 86399)
        stamp = f"2024-04-{day:02d} {sec // 3600:02d}:{sec // 60 % 60:02d}:{sec % 60:02d}"
        if i % 97 == 0:
            stamp = stamp.replace(" ", "T") + "Z"
        if i % 89 == 0:
            stamp = stamp.replace(" ", "T") + "+02:00"
        kind = rng.choice(types)
        duration = str(rng.randint(1, 900)) if kind in ("play", "complete") else None
        rows.append((kind, user, episode, stamp, duration))
    rows += [rows[5], rows[5], ("PLAY", "hot", "ep_1", "2024-04-02 10:00:00", "5"), (None, "hot", "ep_1", None, None),
             ("play", "", "ep_1", "2024-04-02 10:00:00", "5"), ("play", "hot", "ep_1", "not-a-time", "12.5"),
             ("complete", "hot", "ep_1", "2024-04-30 23:59:59", "1e3"), ("seek", " ", "ep_2", "2024-04-03 01:02:03", "")]
    cols = ["event_type", "user_id", "episode_id", "timestamp", "duration"]
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)}, schema=pa.schema([(c, pa.string()) for c in cols]))
    pq.write_table(table, f"{folder}/event_logs.parquet")
    pq.write_table(table.slice(0, 0), f"{folder}/event_updates.parquet")
    users = [(f"user_{i}", f"2023-{i % 12 + 1:02d}-01", ["US", "DE", "us", None][i % 4]) for i in range(1, 61)]
    users += [("hot", "2022-03-15", "US"), ("hot", "2022-03-15", "US"), ("user_7", "", "FR")]
    pq.write_table(pa.table({"user_id": [u[0] for u in users], "signup_date": [u[1] for u in users],
                             "country": [u[2] for u in users]}), f"{folder}/users.parquet")
    eps = [(f"ep_{i}", f"podcast_{i % 5}", f" Episode {i % 30} ", "2024-01-09", str(600 + 60 * i)) for i in range(1, 41)]
    eps += [("ep_1", "podcast_1", "Episode 1 (re-release)", "2024-02-01", "3000"), ("ep_2", "", "x", None, "10")]
    pq.write_table(pa.table({k: [e[i] for e in eps] for i, k in enumerate(
        ["episode_id", "podcast_id", "title", "release_date", "duration_seconds"])}), f"{folder}/episodes.parquet")
    return str(folder)


@pytest.mark.parametrize("name, job, statement", [
    ("fact", jobs.build_fact_listening_sessions, sql.FACT_LISTENING_SESSIONS_SQL),
    ("daily", jobs.build_daily_user_activity, sql.DAILY_USER_ACTIVITY_SQL),
    ("country", jobs.listen_through_rate_by_country, sql.LISTEN_THROUGH_RATE_BY_COUNTRY_SQL),
    ("funnel", jobs.completion_funnel_by_episode, sql.COMPLETION_FUNNEL_BY_EPISODE_SQL),
])
def test_hot_user_delivery_matches_sql(spark, hot_delivery, name, job, statement):
    df = job(spark, hot_delivery)
    cols, expected = duckdb_rows(hot_delivery, statement)
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
