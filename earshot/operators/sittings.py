"""Listening sittings: what a listener did without a longer break, over all episodes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def listening_sittings(distinct_events: DataFrame, max_gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """``user_id, sitting_start, sitting_end, events, episodes, episodes_completed, total_listen_duration``.

    A user's event belongs to the sitting of the one before if it follows within ``max_gap``, the limit included.
    Events without a readable time are left out.

    Events of one user in one time slot as long as the gap always belong together. They are added up first, so a
    user has at most one row for each slot when breaks are looked for, however many events an account sends.
    Distinct events are dealt out by day, user and episode, so adding up by day, too, needs no shuffle.
    """
    gap = max_gap // dt.timedelta(microseconds=1)
    micros = F.unix_micros("event_timestamp")
    listened = F.when(F.col("event_type").isin("play", "complete"), F.coalesce("duration_seconds", F.lit(0))).otherwise(0)
    # Slots are used twice. The join below asks for slots that aren't null; said here, both uses read and shuffle events alike, and so once.
    slots = distinct_events.withColumn("slot", F.floor(micros / gap)).where("slot IS NOT NULL").groupBy("event_date", "user_id", "episode_id", "slot").agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"), F.count(F.lit(1)).alias("events"),
        F.max((F.col("event_type") == "complete").cast("int")).alias("completed"), F.sum(listened.cast("long")).alias("listened"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    times = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    begins = F.when(F.coalesce(F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > gap, F.lit(True)), F.col("first"))
    sittings = times.withColumn("begins", begins).select("user_id", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("sitting_start"))
    per_episode = slots.join(sittings, ["user_id", "slot"]).groupBy("user_id", "sitting_start", "episode_id").agg(
        F.max("last").alias("last"), F.sum("events").alias("events"), F.max("completed").alias("completed"), F.sum("listened").alias("listened"))
    return per_episode.groupBy("user_id", "sitting_start").agg(
        F.max("last").alias("sitting_end"), F.sum("events").alias("events"), F.count(F.lit(1)).alias("episodes"),
        F.sum("completed").cast("long").alias("episodes_completed"), F.sum("listened").alias("total_listen_duration"))
