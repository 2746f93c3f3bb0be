"""Sittings, title search, the homepage line-up and the return forecast. All events and titles are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from compare import duckdb_rows

from earshot.config import DEFAULT_CLOCK
from earshot.operators import forecast, releases, search, sittings
from earshot.operators.sessions import dedupe_events
from earshot.plans import duckdb_sql as sql
from earshot.plans import jobs

EVENTS = "event_type string, user_id string, episode_id string, event_timestamp timestamp, duration_seconds int"


def test_sittings_end_after_a_longer_break_only(spark):
    start = dt.datetime(2024, 3, 1, 23, 50)
    pick = random.Random(6)
    gaps = [pick.choice([0, 1, 600, 1799.999999, 1800, 1800.000001, 1801, 9000]) for _ in range(300)]
    rows, at = [], start
    for gap in gaps:
        at += dt.timedelta(seconds=gap)
        rows.append((pick.choice(["play", "seek", "complete"]), "u", f"e{pick.randint(1, 3)}", at, pick.choice([None, -5, 0, 60])))
    odd = [("play", "u", "e1", None, 5), ("pause", "v", "e1", start, 7)]
    got = sorted(map(tuple, sittings.listening_sittings(dedupe_events(spark.createDataFrame(rows + rows[:50] + odd, EVENTS))).collect()))
    runs = []
    for row in sorted(set(rows), key=lambda r: r[3]):
        if not runs or row[3] - runs[-1][-1][3] > dt.timedelta(minutes=30):
            runs.append([])
        runs[-1].append(row)
    want = [("u", r[0][3], r[-1][3], len(r), len({e[2] for e in r}), len({e[2] for e in r if e[0] == "complete"}), sum(e[4] or 0 for e in r if e[0] != "seek")) for r in runs]
    assert got == sorted(want + [("v", start, start, 1, 1, 0, 0)])


def test_search_terms(spark):
    titles = [("a", "Über Karten: ÜBER-Land 2"), ("b", "über"), ("b", "Наука и 世界 été"), ("c", "́ ... 🎧"), ("d", None), ("a", "land")]
    events = spark.createDataFrame([("u1", "b"), ("u1", "b"), ("u2", "b"), ("u1", "A")], "user_id string, episode_id string")
    got = sorted(map(tuple, search.episode_search_index(spark.createDataFrame(titles, "episode_id string, title string"), events).collect()))
    assert got == sorted([("über", 1, "b", 2, 2), ("über", 2, "a", 0, 2), ("karten", 1, "a", 0, 1), ("land", 1, "a", 0, 1), ("2", 1, "a", 0, 1),
                          ("наука", 1, "b", 2, 1), ("и", 1, "b", 2, 1), ("世界", 1, "b", 2, 1), ("été", 1, "b", 2, 1)])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_homepage_line_up(spark, data_dir, folder):
    _, pairs = duckdb_rows(f"{data_dir}/{folder}", sql.HOMEPAGE_AUDIENCES_SQL)
    audiences = {}
    for podcast, episode, user in pairs:
        audiences.setdefault((podcast, episode), set()).add(user)
    want, reached = [], set()
    for place in range(1, 11):
        adds = {c: len(users - reached) for c, users in audiences.items()}
        best = min(adds, key=lambda c: (-adds[c], -len(audiences[c]), c[1], c[0]), default=None)
        if best is None or not adds[best]:
            break
        reached |= audiences[best]
        want.append((place, *best, len(audiences[best]), adds[best], len(reached)))
    assert list(map(tuple, jobs.choose_homepage_episodes(spark, f"{data_dir}/{folder}").collect())) == want


def test_homepage_without_new_releases(spark):
    ages = spark.createDataFrame([("e", "p", 15), ("f", "p", -1), ("g", "p", None)], "episode_id string, podcast_id string, days_since_release long")
    assert releases.choose_homepage_episodes(spark.createDataFrame([("u", "e")], "user_id string, episode_id string"), ages).count() == 0


def test_forecast_beats_the_overall_share(spark, data_dir):
    date, source = dt.date(2024, 4, 17), f"{data_dir}/sf0.01"
    got = {r.user_id: (r.last_active_date, r.return_probability) for r in jobs.forecast_listener_returns(spark, source, date).collect()}
    days = {}
    for r in jobs.model_for(spark, source).distinct_events.select("user_id", "event_date").where("event_date IS NOT NULL").distinct().collect():
        days.setdefault(r.user_id, set()).add(r.event_date)
    month, ahead = date - dt.timedelta(days=28), date + dt.timedelta(days=14)
    last = {u: max(d for d in seen if d < date) for u, seen in days.items() if any(month <= d < date for d in seen)}
    assert {u: d for u, (d, _) in got.items()} == last and len(last) > 1000
    back = {u: any(date <= d < ahead for d in days[u]) for u in last}
    share = sum(back.values()) / len(back)
    loss = lambda chance: -sum(math.log(chance(u) if back[u] else 1 - chance(u)) for u in back) / len(back)
    assert loss(lambda u: got[u][1]) <= 0.97 * loss(lambda u: share)
    assert abs(sum(p for _, p in got.values()) / len(got) - share) <= 0.05


def test_forecast_ignores_what_comes_later(spark, sf0001):
    date = dt.date(2024, 4, 17)
    events = jobs.model_for(spark, sf0001, DEFAULT_CLOCK).stg_events
    whole, known = (sorted(map(tuple, forecast.listener_returns(e, date).collect())) for e in (events, events.where("event_timestamp < '2024-04-17'")))
    assert whole == known and all(0 < p < 1 for *_, p in whole)
    assert forecast.listener_returns(events.where("event_timestamp > '2024-04-10'"), date).select("return_probability").distinct().count() == 1
