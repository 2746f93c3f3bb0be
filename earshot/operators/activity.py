"""The daily user activity mart.

The fact is first aggregated per user and session date (distinct episodes, podcasts and
sessions; summed listening, completions and exact score), and only then joined to the user
dimension. A user's dimension rows are grouped by their attributes with a multiplicity k: a
session paired with k identical dimension rows counts k times in the sums but once in the
distinct counts, exactly as pairing the fact rows first would. Joining after the aggregation
moves far fewer rows through the join shuffle.

Sessions are dealt out by date and user once, and all that is counted of a user-day is counted there. That
is little even for a very active account: its events are sessions by then, at most one for each episode.
Two distinct counts in one aggregate would make Spark shuffle three copies of every session, twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.metrics import engagement_level, power_user_flag
from earshot.functions.rounding import round_ratio, to_units, units_to_double

DAILY_COLUMNS = (
    "user_id",
    "session_date",
    "country",
    "signup_date",
    "user_cohort",
    "episodes_listened",
    "podcasts_listened",
    "total_daily_listen_duration",
    "total_daily_listen_minutes",
    "episodes_completed",
    "daily_engagement_score",
    "total_sessions",
    "is_power_user_day",
    "daily_engagement_level",
)


def user_day_partials(fact: DataFrame) -> DataFrame:
    """Per user and session date: distinct episodes, podcasts and sessions, and the sums.

    A session key is a hash of (user, episode, session date), so within one user-day the
    distinct keys are the distinct episode ids, plus one key for sessions without an episode id.
    """

    def first(column: str) -> Column:
        """Whether a row is the first of its user-day with this value."""
        same = Window.partitionBy("session_date", "user_id", column).orderBy(column)
        return F.col(column).isNotNull() & (F.row_number().over(same) == 1)

    dealt = fact.select("user_id", "session_date", "episode_id", "podcast_id", "total_listen_duration", "completed_episode", to_units(F.col("engagement_score"), 2).alias("score_units")).repartition("session_date", "user_id")
    marked = dealt.withColumn("new_episode", first("episode_id")).withColumn("new_podcast", first("podcast_id"))
    return marked.groupBy("user_id", "session_date").agg(
        F.count_if("new_episode").alias("episodes_listened"),
        F.count_if("new_podcast").alias("podcasts_listened"),
        (F.count_if("new_episode") + F.max(F.col("episode_id").isNull().cast("long"))).alias("total_sessions"),
        F.sum("total_listen_duration").alias("listen"),
        F.sum("completed_episode").cast("long").alias("completed"),
        F.sum("score_units").alias("score_units"),
    )


def user_versions(dim_users: DataFrame) -> DataFrame:
    """Distinct (user, country, signup, cohort) dimension entries with how often each occurs."""
    return dim_users.groupBy("user_id", "country", "signup_date", "user_cohort").agg(
        F.count(F.lit(1)).alias("copies")
    )


def daily_user_activity(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """mart_daily_user_activity: one row per user, session date and user attributes."""
    joined = user_day_partials(fact).join(user_versions(dim_users), "user_id", "left")
    k = F.coalesce(F.col("copies"), F.lit(1)).cast("long")
    listen = F.col("listen") * k
    score_units = F.col("score_units") * k
    return joined.select(
        "user_id",
        "session_date",
        "country",
        "signup_date",
        "user_cohort",
        "episodes_listened",
        "podcasts_listened",
        listen.alias("total_daily_listen_duration"),
        round_ratio(listen, 60, 2).alias("total_daily_listen_minutes"),
        (F.col("completed") * k).alias("episodes_completed"),
        units_to_double(score_units, 2).alias("daily_engagement_score"),
        "total_sessions",
        power_user_flag(F.col("episodes_listened")).alias("is_power_user_day"),
        engagement_level(score_units).alias("daily_engagement_level"),
    )
