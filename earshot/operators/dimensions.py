"""User and episode dimensions, and episode age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.metrics import age_category, days_between, length_category, user_cohort
from earshot.functions.parsing import leading_date
from earshot.functions.rounding import round_ratio


def user_dimension(stg_users: DataFrame, as_of: dt.date) -> DataFrame:
    """dim_users: days since signup (negative for future signups) and lifecycle cohort."""
    days = days_between(F.lit(as_of), F.col("signup_date"))
    return stg_users.select(
        "user_id",
        "signup_date",
        "country",
        days.alias("days_since_signup"),
        user_cohort(days).alias("user_cohort"),
    )


def episode_dimension(stg_episodes: DataFrame) -> DataFrame:
    """dim_episodes: length in minutes (2 places) and length category."""
    seconds = F.col("duration_seconds")
    return stg_episodes.select(
        "episode_id",
        "podcast_id",
        "title",
        "release_date_str",
        "duration_seconds",
        round_ratio(seconds, 60, 2).alias("duration_minutes"),
        length_category(seconds).alias("duration_category"),
    )


def episode_age(stg_episodes: DataFrame, as_of: dt.date) -> DataFrame:
    """Days since release and content lifecycle stage of each catalogue row."""
    released = leading_date(F.col("release_date_str"))
    days = days_between(F.lit(as_of), released)
    return stg_episodes.select(
        "episode_id",
        "podcast_id",
        "title",
        released.alias("release_date"),
        days.alias("days_since_release"),
        age_category(days).alias("episode_age_category"),
    )
