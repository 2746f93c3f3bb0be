"""Staging: validate and type the three raw inputs.

Nothing is trimmed or case-folded in ids or event types: ``PLAY`` is not a playback event and an
id made of one space is kept. Event values that cannot be read become NULL; a bad signup date or
episode length fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.config import EVENT_TYPES, MALFORMED_TIMESTAMP
from earshot.functions.parsing import parse_duration, parse_event_time, strict_date, strict_int, trim_edges

STAGED_EVENT_COLUMNS = ("event_type", "user_id", "episode_id", "event_timestamp", "duration_seconds")

# Validation rules for raw events, in the order they are checked.
REJECT_MISSING_USER = "missing_user"
REJECT_MISSING_EPISODE = "missing_episode"
REJECT_BAD_EVENT_TYPE = "bad_event_type"
REJECT_MISSING_TIMESTAMP = "missing_timestamp"
REJECTION_RULES = (REJECT_MISSING_USER, REJECT_MISSING_EPISODE, REJECT_BAD_EVENT_TYPE, REJECT_MISSING_TIMESTAMP)


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def rejection_reason(raw: DataFrame) -> Column:
    """The first validation rule a raw event breaks, NULL for an accepted event."""
    return (
        F.when(~_present(raw["user_id"]), F.lit(REJECT_MISSING_USER))
        .when(~_present(raw["episode_id"]), F.lit(REJECT_MISSING_EPISODE))
        .when(~F.coalesce(raw["event_type"].isin(*EVENT_TYPES), F.lit(False)), F.lit(REJECT_BAD_EVENT_TYPE))
        .when(
            ~_present(raw["timestamp"]) | (raw["timestamp"] == MALFORMED_TIMESTAMP),
            F.lit(REJECT_MISSING_TIMESTAMP),
        )
    )


def is_valid_event(raw: DataFrame) -> Column:
    """True for raw events that pass every validation rule."""
    return (
        _present(raw["user_id"])
        & _present(raw["episode_id"])
        & raw["event_type"].isin(*EVENT_TYPES)
        & _present(raw["timestamp"])
        & (raw["timestamp"] != MALFORMED_TIMESTAMP)
    )


def valid_events(raw: DataFrame) -> DataFrame:
    """Raw events that pass validation, still as text."""
    return raw.filter(is_valid_event(raw))


def type_events(raw: DataFrame) -> DataFrame:
    """Raw event text -> typed columns (time as an instant, duration as INT)."""
    return raw.select(
        "event_type",
        "user_id",
        "episode_id",
        parse_event_time(F.col("timestamp")).alias("event_timestamp"),
        parse_duration(F.col("duration")).alias("duration_seconds"),
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """stg_events: valid events, typed; repeats stay, unreadable times and durations are NULL."""
    return type_events(valid_events(raw))


def clean_events_parsed(raw: DataFrame) -> DataFrame:
    """stg_events without the rows whose time could not be read."""
    return clean_events(raw).filter(F.col("event_timestamp").isNotNull())


def quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw events into (accepted typed events, rejected raw rows with their reason)."""
    rejected = raw.withColumn("reason", rejection_reason(raw)).filter(F.col("reason").isNotNull())
    return clean_events(raw), rejected


def clean_users(raw: DataFrame, strict: bool = True) -> DataFrame:
    """stg_users: ids present, signup text read strictly as a date, country unchanged.

    ``strict=False`` turns an unreadable signup date into NULL instead of failing the job.
    """
    return raw.filter(_present(raw["user_id"])).select(
        "user_id",
        strict_date(F.col("signup_date"), "users.signup_date", strict).alias("signup_date"),
        "country",
    )


def clean_episodes(raw: DataFrame, strict: bool = True) -> DataFrame:
    """stg_episodes: ids and podcast present, title trimmed, unusable release text and lengths NULL.

    ``strict=False`` turns a non-integer length into NULL instead of failing the job.
    """
    release = trim_edges(F.col("release_date"))
    length = strict_int(F.col("duration_seconds"), "episodes.duration_seconds", strict)
    return raw.filter(_present(raw["episode_id"]) & _present(raw["podcast_id"])).select(
        "episode_id",
        "podcast_id",
        trim_edges(F.col("title")).alias("title"),
        F.when(F.length(release) >= 8, release).alias("release_date_str"),
        F.when(length > 0, length).alias("duration_seconds"),
    )
