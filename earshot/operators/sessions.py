"""Distinct events, enrichment, listening sessions and the session fact.

Plan shape. Sessions group distinct events by user and episode (lifetime grain) or by user,
episode and event date (daily grain), together with the episode's catalogue attributes. Because
every event of a user and episode is paired with the same catalogue rows, the events are
aggregated *before* the catalogue join: one partial row per session is joined instead of one row
per event. A catalogue row repeated k times pairs each event k times, so counts and listening
time of that session are multiplied by k, which keeps the result identical to pairing first.

Distinct events are dealt out by day, user and episode. Repeats name the same instant and so meet, a hot user
or episode is spread over all tasks, and what a user heard of an episode on one day stays together: one partial
row for it is shuffled to its session, not one for nearly each event. Nearly all events are distinct, so looking
for repeats before that shuffle would only fill the memory of the tasks that read them. Sessions are hash
aggregates with map-side partial aggregation: at most one partial row per map task and session is shuffled, and
no single key's events of all days are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.metrics import (
    engagement_score,
    interactions,
    listen_through_rate,
    session_key,
)
from earshot.functions.parsing import utc_date, whole_epoch_seconds
from earshot.functions.rounding import round_ratio

LIFETIME = "lifetime"
DAILY = "daily"

SESSION_GROUP = ("user_id", "episode_id", "episode_title", "podcast_id", "episode_total_duration")

SESSION_COLUMNS = (
    "user_id",
    "episode_id",
    "episode_title",
    "podcast_id",
    "episode_total_duration",
    "session_start",
    "session_end",
    "session_duration_seconds",
    "play_events",
    "pause_events",
    "seek_events",
    "complete_events",
    "total_listen_duration",
    "completed_episode",
    "session_date",
)

FACT_COLUMNS = (
    "session_key",
    "user_id",
    "episode_id",
    "episode_title",
    "podcast_id",
    "episode_total_duration",
    "session_start",
    "session_end",
    "session_duration_seconds",
    "session_duration_minutes",
    "play_events",
    "pause_events",
    "seek_events",
    "complete_events",
    "total_listen_duration",
    "total_listen_minutes",
    "completed_episode",
    "listen_through_rate",
    "engagement_score",
    "session_date",
)

EVENT_COLUMNS = ("event_type", "user_id", "episode_id", "event_timestamp", "duration_seconds")
DISTINCT_EVENT_COLUMNS = (*EVENT_COLUMNS, "event_date")


def dealt_events(stg_events: DataFrame) -> DataFrame:
    """Staged events with their UTC date, repeats included, dealt out by day, user and episode."""
    return stg_events.select(*EVENT_COLUMNS, utc_date(F.col("event_timestamp")).alias("event_date")).repartition("event_date", "user_id", "episode_id")


def dedupe_events(stg_events: DataFrame) -> DataFrame:
    """Distinct staged events (all five typed columns equal, NULLs equal) with their UTC date.

    Time texts that name the same instant are equal once typed; rows differing only in duration
    stay apart.

    Repeats are found by sorting, time first since it differs most. A hash aggregate would hold each event twice,
    in about three times the memory.
    """
    repeats = Window.partitionBy("event_timestamp", "user_id", "episode_id", "event_type", "duration_seconds", "event_date").orderBy("event_timestamp")
    return dealt_events(stg_events).withColumn("nth", F.row_number().over(repeats)).where("nth = 1").drop("nth")


def dedupe_events_by_key(stg_events: DataFrame) -> DataFrame:
    """One row per user, episode, time and type; the largest non-NULL duration survives."""
    key = ("user_id", "episode_id", "event_timestamp", "event_type")
    return (
        stg_events.repartition(*key)
        .groupBy(*key)
        .agg(F.max("duration_seconds").alias("duration_seconds"))
        .withColumn("event_date", utc_date(F.col("event_timestamp")))
        .select("user_id", "episode_id", "event_timestamp", "event_type", "duration_seconds", "event_date")
    )


def enrich_events(distinct_events: DataFrame, stg_episodes: DataFrame, *more: str) -> DataFrame:
    """events_enriched: each distinct event paired with every catalogue row of its episode.

    Events of unknown episodes keep one row with NULL episode columns. ``more`` names further columns to keep.
    """
    episodes = stg_episodes.select(
        "episode_id",
        F.col("duration_seconds").alias("episode_total_duration"),
        F.col("title").alias("episode_title"),
        "podcast_id",
    )
    return distinct_events.join(episodes, "episode_id", "left").select(
        "user_id",
        "episode_id",
        "event_type",
        "event_timestamp",
        F.col("duration_seconds").alias("event_duration"),
        "event_date",
        "episode_total_duration",
        "episode_title",
        "podcast_id",
        *more,
    )


def _is(t: str) -> Column:
    return F.col("event_type") == t


def session_partials(distinct_events: DataFrame, grain: str = LIFETIME) -> DataFrame:
    """Per user and episode (and event date at daily grain): times, counts and listening."""
    keys = ["user_id", "episode_id"] + (["event_date"] if grain == DAILY else [])
    listened = F.when(_is("play") | _is("complete"), F.coalesce(F.col("duration_seconds"), F.lit(0))).otherwise(0)
    return distinct_events.groupBy(*keys).agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count_if(_is("play")).alias("play_events"),
        F.count_if(_is("pause")).alias("pause_events"),
        F.count_if(_is("seek")).alias("seek_events"),
        F.count_if(_is("complete")).alias("complete_events"),
        F.sum(listened.cast("long")).alias("total_listen_duration"),
    )


def episode_attributes(stg_episodes: DataFrame) -> DataFrame:
    """Distinct (episode, title, podcast, length) catalogue entries with how often each occurs."""
    return stg_episodes.groupBy(
        "episode_id",
        F.col("title").alias("episode_title"),
        "podcast_id",
        F.col("duration_seconds").alias("episode_total_duration"),
    ).agg(F.count(F.lit(1)).alias("copies"))


def sessions_from_partials(partials: DataFrame, stg_episodes: DataFrame, grain: str = LIFETIME) -> DataFrame:
    """Attach catalogue attributes to session partials (see the module note on multiplicity)."""
    joined = partials.join(episode_attributes(stg_episodes), "episode_id", "left")
    k = F.coalesce(F.col("copies"), F.lit(1)).cast("long")
    session_date = F.col("event_date") if grain == DAILY else utc_date(F.col("session_start"))
    return joined.select(
        "user_id",
        "episode_id",
        "episode_title",
        "podcast_id",
        "episode_total_duration",
        "session_start",
        "session_end",
        (whole_epoch_seconds(F.col("session_end")) - whole_epoch_seconds(F.col("session_start"))).alias(
            "session_duration_seconds"
        ),
        (F.col("play_events") * k).alias("play_events"),
        (F.col("pause_events") * k).alias("pause_events"),
        (F.col("seek_events") * k).alias("seek_events"),
        (F.col("complete_events") * k).alias("complete_events"),
        (F.col("total_listen_duration") * k).alias("total_listen_duration"),
        (F.col("complete_events") > 0).cast("int").alias("completed_episode"),
        session_date.alias("session_date"),
    )


def session_metrics(distinct_events: DataFrame, stg_episodes: DataFrame, grain: str = LIFETIME) -> DataFrame:
    """int_session_metrics at lifetime (default) or daily grain."""
    return sessions_from_partials(session_partials(distinct_events, grain), stg_episodes, grain)


def session_fact(sessions: DataFrame) -> DataFrame:
    """fact_listening_sessions: sessions plus key, minutes, listen-through rate and score."""
    listened = F.col("total_listen_duration")
    inter = interactions(F.col("complete_events"), F.col("play_events"), F.col("pause_events"), F.col("seek_events"))
    return sessions.select(
        session_key(F.col("user_id"), F.col("episode_id"), F.col("session_date")).alias("session_key"),
        "user_id",
        "episode_id",
        "episode_title",
        "podcast_id",
        "episode_total_duration",
        "session_start",
        "session_end",
        "session_duration_seconds",
        round_ratio(F.col("session_duration_seconds"), 60, 2).alias("session_duration_minutes"),
        "play_events",
        "pause_events",
        "seek_events",
        "complete_events",
        "total_listen_duration",
        round_ratio(listened, 60, 2).alias("total_listen_minutes"),
        "completed_episode",
        listen_through_rate(listened, F.col("episode_total_duration")).alias("listen_through_rate"),
        engagement_score(listened, inter).alias("engagement_score"),
        "session_date",
    )
