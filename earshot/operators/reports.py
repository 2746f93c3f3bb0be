"""Reports over the session fact, the dimensions and the daily mart.

Reports join a dimension with an inner join (sessions of unknown users or episodes drop out),
group, and round with exact integer arithmetic (``earshot.functions.rounding``). Means of
already-rounded metrics are computed from exact scaled sums, so results do not depend on
partitioning or addition order.

Several reports need "distinct X per group" together with other measures. Where a per-entity
flag is needed (players, completers, power users), the data is first aggregated per
(group, entity) and then per group: two hash aggregates with map-side partial aggregation, which
keeps hot groups spread across tasks and avoids the row expansion of multiple distinct
aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.parsing import utc_date, utc_hour, whole_epoch_seconds
from earshot.functions.rounding import exact_mean, mean_of_rounded, round_ratio


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def sessions_with_episodes(fact: DataFrame, dim_episodes: DataFrame, *dim_cols: str) -> DataFrame:
    """Sessions of catalogued episodes, with the dimension's attributes (dimension wins).

    Inner join: sessions of unknown episodes drop out; a repeated catalogue row pairs twice.
    """
    dim_cols = dim_cols or tuple(c for c in dim_episodes.columns if c != "episode_id")
    fact_cols = [c for c in fact.columns if c not in dim_cols or c == "episode_id"]
    return fact.select(*fact_cols).join(dim_episodes.select("episode_id", *dim_cols), "episode_id", "inner")


def sessions_with_users(fact: DataFrame, dim_users: DataFrame, *dim_cols: str) -> DataFrame:
    """Sessions of catalogued users, with the dimension's attributes (inner join)."""
    dim_cols = dim_cols or tuple(c for c in dim_users.columns if c != "user_id")
    fact_cols = [c for c in fact.columns if c not in dim_cols or c == "user_id"]
    return fact.select(*fact_cols).join(dim_users.select("user_id", *dim_cols), "user_id", "inner")


def attach_users(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Sessions with their user's country, signup date and cohort; unknown users keep NULLs."""
    return fact.join(dim_users.select("user_id", "country", "signup_date", "user_cohort"), "user_id", "left")


_with_episode = sessions_with_episodes
_with_user = sessions_with_users


def recent_completions(fact: DataFrame, analysis_date: dt.date, days: int = 7) -> DataFrame:
    """Completed sessions dated from ``analysis_date - days`` to ``analysis_date``, both included."""
    return fact.filter(
        (F.col("completed_episode") == 1)
        & F.col("session_date").between(F.date_sub(F.lit(analysis_date), days), F.lit(analysis_date))
    )


def _mean_rate() -> Column:
    return mean_of_rounded(F.col("listen_through_rate"), 4, 4)


def _minutes(seconds_sum: Column) -> Column:
    return round_ratio(seconds_sum, 60, 2)


# --- The project's four analyses -------------------------------------------------------------


def episode_completions(
    fact: DataFrame, dim_episodes: DataFrame, analysis_date: dt.date, days: int = 7
) -> DataFrame:
    """Completed sessions dated in the ``days + 1`` dates ending on ``analysis_date``, per episode."""
    recent = recent_completions(fact, analysis_date, days).select("episode_id", "user_id", "listen_through_rate")
    joined = recent.join(
        dim_episodes.select("episode_id", F.col("title").alias("episode_title"), "podcast_id"), "episode_id"
    )
    return joined.groupBy("episode_id", "episode_title", "podcast_id").agg(
        F.count(F.lit(1)).alias("total_completions"),
        F.count_distinct("user_id").alias("unique_completers"),
        _mean_rate().alias("avg_listen_through_rate"),
    )


def top_episodes(
    fact: DataFrame, dim_episodes: DataFrame, analysis_date: dt.date, days: int = 7, k: int = 10
) -> DataFrame:
    """The k episodes with most completed sessions in the trailing window (a top-k report)."""
    return (
        episode_completions(fact, dim_episodes, analysis_date, days)
        .orderBy(F.col("total_completions").desc(), *_asc("episode_id", "episode_title", "podcast_id"))
        .limit(k)
    )


def episode_chart_history(fact: DataFrame, dim_episodes: DataFrame, last_date: dt.date, charts: int = 17, days: int = 7, k: int = 10) -> DataFrame:
    """The charts of :func:`top_episodes` for ``charts`` dates a week apart, the last one ``last_date``.

    Every completed session is dealt to the charts whose window holds its date, so one pass over the fact makes
    them all. An entry is an episode with its title and podcast. ``previous_rank`` is its place a week earlier,
    ``weeks_on_chart`` the number of charts it was on so far.
    """
    first_date = last_date - dt.timedelta(days=7 * (charts - 1))
    entry = ("episode_id", "episode_title", "podcast_id")
    completed = fact.filter((F.col("completed_episode") == 1) & F.col("session_date").between(F.lit(first_date - dt.timedelta(days=days)), F.lit(last_date)))
    # Charts are numbered from the first; the window of chart n holds the dates from 7n - days to 7n.
    day = F.datediff("session_date", F.lit(first_date))
    held_by = F.sequence(F.greatest(F.ceil(day / 7), F.lit(0)).cast("int"), F.least(F.floor((day + days) / 7), F.lit(charts - 1)).cast("int"))
    counts = completed.select("episode_id", F.explode(F.when(day <= 7 * (charts - 1), held_by)).alias("chart")).groupBy("chart", "episode_id").agg(F.count(F.lit(1)).alias("sessions"))
    versions = dim_episodes.groupBy("episode_id", F.col("title").alias("episode_title"), "podcast_id").agg(F.count(F.lit(1)).alias("copies"))
    place = Window.partitionBy("chart").orderBy(F.desc("total_completions"), *_asc(*entry))
    ranked = (counts.join(versions, "episode_id").withColumn("total_completions", F.col("sessions") * F.col("copies"))
              .withColumn("chart_rank", F.row_number().over(place)).filter(F.col("chart_rank") <= k))
    so_far = Window.partitionBy(*entry).orderBy("chart")
    return ranked.select(
        F.date_add(F.lit(first_date), (F.col("chart") * 7).cast("int")).alias("analysis_date"),
        "chart_rank",
        *entry,
        "total_completions",
        F.max("chart_rank").over(so_far.rangeBetween(-1, -1)).alias("previous_rank"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"),
    )


def listen_through_rate_by_country(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Sessions, users, episodes, minutes, mean session rate and overall ratio per country."""
    joined = _with_user(fact, dim_users, "country")
    length_sum = F.sum("episode_total_duration")
    listen_sum = F.sum("total_listen_duration")
    return (
        joined.groupBy("country")
        .agg(
            F.count_distinct("session_key").alias("total_sessions"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("episode_id").alias("unique_episodes"),
            _minutes(listen_sum).alias("total_listen_minutes"),
            _mean_rate().alias("avg_session_listen_through_rate"),
            F.when(length_sum > 0, round_ratio(listen_sum, length_sum, 4))
            .otherwise(F.lit(0.0))
            .alias("overall_listen_through_rate"),
        )
        .orderBy(F.col("overall_listen_through_rate").desc(), *_asc("country"))
    )


POWER_DAILY = "Daily Power User Counts"
POWER_SUMMARY = "Summary Statistics"
POWER_DAYS = "Power User Days"


def power_users_by_day(daily: DataFrame) -> DataFrame:
    return (
        daily.filter(F.col("is_power_user_day") == 1)
        .groupBy("session_date")
        .agg(F.count_distinct("user_id").alias("power_users_count"))
    )


def power_user_totals(daily: DataFrame) -> DataFrame:
    """One row: distinct power users, distinct users, power-user days, user-days."""
    return daily.agg(
        F.count_distinct(F.when(F.col("is_power_user_day") == 1, F.col("user_id"))).alias("total_unique_power_users"),
        F.count_distinct("user_id").alias("total_unique_users"),
        F.coalesce(F.sum("is_power_user_day").cast("long"), F.lit(0)).alias("total_power_user_days"),
        F.count(F.lit(1)).alias("total_user_days"),
    )


def power_users_analysis(daily: DataFrame) -> DataFrame:
    """Daily power-user counts stacked with two summary rows (shares of users and user-days)."""
    per_day = power_users_by_day(daily).select(
        F.lit(POWER_DAILY).alias("metric_type"),
        "session_date",
        "power_users_count",
        F.lit(None).cast("double").alias("percentage"),
    )
    totals = power_user_totals(daily)
    no_date = F.lit(None).cast("date")
    summary = totals.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit(POWER_SUMMARY).alias("metric_type"),
                    no_date.alias("session_date"),
                    F.col("total_unique_power_users").alias("power_users_count"),
                    round_ratio(F.col("total_unique_power_users") * 100, F.col("total_unique_users"), 2).alias(
                        "percentage"
                    ),
                ),
                F.struct(
                    F.lit(POWER_DAYS).alias("metric_type"),
                    no_date.alias("session_date"),
                    F.col("total_power_user_days").alias("power_users_count"),
                    round_ratio(F.col("total_power_user_days") * 100, F.col("total_user_days"), 2).alias(
                        "percentage"
                    ),
                ),
            )
        )
    )
    return per_day.unionByName(summary).orderBy(*_asc("metric_type", "session_date"))


def podcast_performance(fact: DataFrame, dim_episodes: DataFrame, min_sessions: int = 10) -> DataFrame:
    """Per podcast with at least ``min_sessions`` distinct sessions: reach, completions, rate, listening."""
    joined = _with_episode(fact, dim_episodes, "podcast_id")
    return (
        joined.groupBy("podcast_id")
        .agg(
            F.count_distinct("episode_id").alias("total_episodes"),
            F.count_distinct("user_id").alias("unique_listeners"),
            F.count_distinct("session_key").alias("total_sessions"),
            F.sum("completed_episode").cast("long").alias("total_completions"),
            _mean_rate().alias("avg_listen_through_rate"),
            F.sum("total_listen_duration").alias("total_listen_duration"),
        )
        .filter(F.col("total_sessions") >= min_sessions)
    )


def cohort_activity(daily: DataFrame) -> DataFrame:
    """Active users, mean daily episodes and minutes, power-user days and user-days per cohort."""
    return daily.groupBy("user_cohort").agg(
        F.count_distinct("user_id").alias("users_in_cohort"),
        round_ratio(F.sum("episodes_listened"), F.count(F.lit(1)), 2).alias("avg_daily_episodes"),
        mean_of_rounded(F.col("total_daily_listen_minutes"), 2, 2).alias("avg_daily_listen_minutes"),
        F.sum("is_power_user_day").cast("long").alias("power_user_days"),
        F.count(F.lit(1)).alias("total_user_days"),
    )


def engagement_by_length(fact: DataFrame, dim_episodes: DataFrame) -> DataFrame:
    """Sessions, mean rate, completions and completion percentage per episode length category."""
    joined = _with_episode(fact, dim_episodes, "duration_category")
    return (
        joined.groupBy("duration_category")
        .agg(
            F.count_distinct("session_key").alias("total_sessions"),
            _mean_rate().alias("avg_listen_through_rate"),
            F.sum("completed_episode").cast("long").alias("total_completions"),
        )
        .withColumn(
            "completion_rate_pct", round_ratio(F.col("total_completions") * 100, F.col("total_sessions"), 2)
        )
    )


INSIGHT_PODCASTS = "Podcast Performance"
INSIGHT_COHORTS = "User Cohort Analysis"
INSIGHT_LENGTH = "Engagement by Episode Length"


def additional_insights(fact: DataFrame, dim_episodes: DataFrame, daily: DataFrame, min_sessions: int = 10) -> DataFrame:
    """Podcast performance, cohort activity and engagement by length as three labelled sections."""

    def section(df: DataFrame, label: str, category: str, m1: str, m2: str, m3: str) -> DataFrame:
        return df.select(
            F.lit(label).alias("analysis_type"),
            F.col(category).cast("string").alias("category"),
            F.col(m1).cast("long").alias("metric_1"),
            F.col(m2).cast("double").alias("metric_2"),
            F.col(m3).cast("double").alias("metric_3"),
        )

    podcasts = section(
        podcast_performance(fact, dim_episodes, min_sessions),
        INSIGHT_PODCASTS,
        "podcast_id",
        "total_episodes",
        "unique_listeners",
        "avg_listen_through_rate",
    )
    cohorts = section(
        cohort_activity(daily),
        INSIGHT_COHORTS,
        "user_cohort",
        "users_in_cohort",
        "avg_daily_episodes",
        "avg_daily_listen_minutes",
    )
    lengths = section(
        engagement_by_length(fact, dim_episodes),
        INSIGHT_LENGTH,
        "duration_category",
        "total_sessions",
        "avg_listen_through_rate",
        "completion_rate_pct",
    )
    return podcasts.unionByName(cohorts).unionByName(lengths).orderBy(*_asc("analysis_type", "category"))


def country_engagement(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Active users and mean session engagement score per country, highest mean first."""
    joined = _with_user(fact, dim_users, "country")
    return (
        joined.groupBy("country")
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            exact_mean(F.col("engagement_score"), 2).alias("avg_engagement"),
        )
        .orderBy(F.col("avg_engagement").desc(), *_asc("country"))
    )


def episode_performance_dashboard(fact: DataFrame, dim_episodes: DataFrame) -> DataFrame:
    """Listeners, mean listen-through rate and completions per episode title, most listened first."""
    joined = _with_episode(fact, dim_episodes, "title")
    return (
        joined.groupBy("title")
        .agg(
            F.count_distinct("user_id").alias("unique_listeners"),
            exact_mean(F.col("listen_through_rate"), 4).alias("avg_completion_rate"),
            F.sum("completed_episode").cast("long").alias("total_completions"),
        )
        .orderBy(F.col("unique_listeners").desc(), *_asc("title"))
    )


# --- Further listening analytics ---------------------------------------------------------------


def daily_listening_summary(fact: DataFrame) -> DataFrame:
    """Active listeners, sessions, completions, minutes and power users per session date."""
    per_user = fact.groupBy("session_date", "user_id").agg(
        F.count_distinct("episode_id").alias("episodes"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("completed_episode").cast("long").alias("completions"),
        F.sum("total_listen_duration").alias("listened"),
    )
    return per_user.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("completions").cast("long").alias("completions"),
        _minutes(F.sum("listened")).alias("listen_minutes"),
        F.count_if(F.col("episodes") >= 3).alias("power_users"),
    )


def episode_age_engagement(fact: DataFrame, episode_ages: DataFrame) -> DataFrame:
    """Sessions, listeners, completions and mean rate per episode age category."""
    joined = fact.select("episode_id", "session_key", "user_id", "completed_episode", "listen_through_rate").join(
        episode_ages.select("episode_id", "episode_age_category"), "episode_id"
    )
    return joined.groupBy("episode_age_category").agg(
        F.count_distinct("session_key").alias("sessions"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum("completed_episode").cast("long").alias("completions"),
        _mean_rate().alias("avg_listen_through_rate"),
    )


def country_cohort_engagement(daily: DataFrame) -> DataFrame:
    """Users, user-days, power-user days, mean daily score and minutes per country and cohort."""
    return daily.groupBy("country", "user_cohort").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("user_days"),
        F.sum("is_power_user_day").cast("long").alias("power_user_days"),
        mean_of_rounded(F.col("daily_engagement_score"), 2, 2).alias("avg_daily_score"),
        _minutes(F.sum("total_daily_listen_duration")).alias("listen_minutes"),
    )


def user_listening_summary(fact: DataFrame, daily: DataFrame) -> DataFrame:
    """Lifetime profile of each listener of the fact."""
    per_user = fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("episode_id").alias("episodes"),
        F.count_distinct("podcast_id").alias("podcasts"),
        F.sum("completed_episode").cast("long").alias("completions"),
        _minutes(F.sum("total_listen_duration")).alias("listen_minutes"),
        F.min("session_date").alias("first_session_date"),
        F.max("session_date").alias("last_session_date"),
        F.count_distinct("session_date").alias("active_days"),
    )
    power = (
        daily.filter(F.col("is_power_user_day") == 1)
        .groupBy("user_id")
        .agg(F.count_distinct("session_date").alias("power_user_days"))
    )
    return per_user.join(power, "user_id", "left").withColumn(
        "power_user_days", F.coalesce(F.col("power_user_days"), F.lit(0)).cast("long")
    )


def podcast_daily_listeners(fact: DataFrame) -> DataFrame:
    """Listeners, sessions, completions and minutes per podcast and session date."""
    return (
        fact.filter(F.col("podcast_id").isNotNull())
        .groupBy("podcast_id", "session_date")
        .agg(
            F.count_distinct("user_id").alias("listeners"),
            F.count(F.lit(1)).alias("sessions"),
            F.sum("completed_episode").cast("long").alias("completions"),
            _minutes(F.sum("total_listen_duration")).alias("listen_minutes"),
        )
    )


def completion_funnel_by_episode(fact: DataFrame) -> DataFrame:
    """Users who reached, played and completed each episode, and the completion percentage."""
    per_user = fact.groupBy("episode_id", "user_id").agg(
        F.max((F.col("play_events") > 0).cast("int")).alias("played"),
        F.max((F.col("completed_episode") == 1).cast("int")).alias("completed"),
    )
    funnel = per_user.groupBy("episode_id").agg(
        F.count("user_id").alias("reached"),
        F.sum("played").cast("long").alias("players"),
        F.sum("completed").cast("long").alias("completers"),
    )
    return funnel.withColumn("completion_pct", round_ratio(F.col("completers") * 100, F.col("reached"), 2))


def engagement_level_distribution(daily: DataFrame) -> DataFrame:
    """User-days per engagement level on each date, with the level's share of that date."""
    per_level = daily.groupBy("session_date", "daily_engagement_level").agg(
        F.count(F.lit(1)).alias("user_days"),
        F.count_distinct("user_id").alias("users"),
    )
    # At most four levels per date, so each window partition is tiny.
    date_rows = F.sum("user_days").over(Window.partitionBy("session_date"))
    return per_level.withColumn("share_pct", round_ratio(F.col("user_days") * 100, date_rows, 2))


def weekly_active_listeners(fact: DataFrame) -> DataFrame:
    """Listeners, sessions, completions and minutes per week starting Monday."""
    return (
        fact.filter(F.col("session_date").isNotNull())
        .withColumn("week_start", F.date_trunc("week", F.col("session_date")).cast("date"))
        .groupBy("week_start")
        .agg(
            F.count_distinct("user_id").alias("listeners"),
            F.count(F.lit(1)).alias("sessions"),
            F.sum("completed_episode").cast("long").alias("completions"),
            _minutes(F.sum("total_listen_duration")).alias("listen_minutes"),
        )
    )


def signup_cohort_monthly_activity(daily: DataFrame) -> DataFrame:
    """Active listeners and user-days per signup month and activity month.

    A user's active days of a month are the bits of one number, so no table of all user-days is held to count them.
    """
    per_user = (
        daily.filter(F.col("session_date").isNotNull())
        .select(
            F.trunc("signup_date", "month").alias("signup_month"),
            F.trunc("session_date", "month").alias("activity_month"),
            "user_id",
            F.expr("shiftleft(1, day(session_date) - 1)").alias("day"),
        )
        .groupBy("signup_month", "activity_month", "user_id")
        .agg(F.bit_count(F.bit_or("day")).alias("days"))
    )
    return per_user.groupBy("signup_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("days").cast("long").alias("user_days"),
    )


def top_podcasts_by_country(fact: DataFrame, dim_users: DataFrame, k: int = 3) -> DataFrame:
    """The k podcasts with most distinct listeners in each country (a top-k per group report).

    Ranking uses ``row_number() <= k``, which Spark plans as a partial per-partition top-k before
    the shuffle (window group limit), so a country with many podcasts is not sorted in one task.
    """
    joined = _with_user(fact.filter(F.col("podcast_id").isNotNull()), dim_users, "country")
    per_podcast = joined.groupBy("country", "podcast_id").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("session_key").alias("sessions"),
    )
    order = Window.partitionBy("country").orderBy(
        F.col("listeners").desc(), F.col("sessions").desc(), F.col("podcast_id").asc_nulls_last()
    )
    return (
        per_podcast.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("country", "rank", "podcast_id", "listeners", "sessions")
    )


def power_user_streaks(daily: DataFrame) -> DataFrame:
    """Longest run of consecutive power-user dates per user and its first date.

    Gaps and islands: within a user, consecutive dates minus their row number give a constant.
    A user's window holds at most one row per calendar date, so it is bounded by the date range.
    """
    dates = (
        daily.filter((F.col("is_power_user_day") == 1) & F.col("session_date").isNotNull())
        .select("user_id", "session_date")
        .distinct()
    )
    order = Window.partitionBy("user_id").orderBy("session_date")
    islands = dates.withColumn("island", F.date_sub(F.col("session_date"), F.row_number().over(order)))
    runs = islands.groupBy("user_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("session_date").alias("start")
    )
    best = runs.groupBy("user_id").agg(
        F.sum("length").cast("long").alias("power_days"),
        # Longest run first; among equally long runs the earliest start wins.
        F.max(F.struct(F.col("length"), (-F.unix_date(F.col("start"))).alias("neg"), F.col("start"))).alias("best"),
    )
    return best.select(
        "user_id",
        "power_days",
        F.col("best.length").cast("long").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
    )


def listen_through_rate_histogram(fact: DataFrame) -> DataFrame:
    """Sessions per listen-through-rate tenth, with over-listening and unknown lengths apart."""
    labels = F.array(*[F.lit(f"{i / 10:.1f}-{(i + 1) / 10:.1f}") for i in range(10)])
    tenth = F.floor(F.round(F.col("listen_through_rate") * F.lit(10000.0)) / F.lit(1000)).cast("int")
    bucket = (
        F.when(F.col("episode_total_duration").isNull(), F.lit("unknown_length"))
        .when(F.col("listen_through_rate") == 0, F.lit("zero"))
        .when(F.col("listen_through_rate") >= 1, F.lit("1.0+"))
        .otherwise(F.element_at(labels, tenth + 1))
    )
    per_bucket = fact.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("completed_episode") == 1).alias("completed_sessions"),
    )
    # At most 13 buckets: the total is a window over a tiny relation.
    total = F.sum("sessions").over(Window.partitionBy())
    return per_bucket.withColumn("share_pct", round_ratio(F.col("sessions") * 100, total, 2))


def listening_hour_profile(distinct_events: DataFrame) -> DataFrame:
    """Distinct events, listeners and listened seconds by UTC hour of day and event type."""
    return (
        distinct_events.filter(F.col("event_timestamp").isNotNull())
        .groupBy(utc_hour(F.col("event_timestamp")).alias("hour_utc"), "event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("listeners"),
            F.sum(F.coalesce(F.col("duration_seconds"), F.lit(0)).cast("long")).alias("listened_seconds"),
        )
    )


def episode_completion_latency(distinct_events: DataFrame) -> DataFrame:
    """How long listeners take to finish an episode, per episode.

    For each user and episode with a complete event: whole seconds from the first event to the
    first complete event. Per episode: completed sessions, mean and longest time to complete in
    minutes (1 place), and the percentage finished on the UTC day they started (2 places).
    """
    timed = distinct_events.filter(F.col("event_timestamp").isNotNull())
    per_session = timed.groupBy("user_id", "episode_id").agg(
        F.min("event_timestamp").alias("started"),
        F.min(F.when(F.col("event_type") == "complete", F.col("event_timestamp"))).alias("completed"),
    ).filter(F.col("completed").isNotNull())
    seconds = whole_epoch_seconds(F.col("completed")) - whole_epoch_seconds(F.col("started"))
    same_day = (utc_date(F.col("completed")) == utc_date(F.col("started"))).cast("long")
    return (
        per_session.select("episode_id", seconds.alias("seconds"), same_day.alias("same_day"))
        .groupBy("episode_id")
        .agg(
            F.count(F.lit(1)).alias("completed_sessions"),
            round_ratio(F.sum("seconds"), F.count(F.lit(1)) * 60, 1).alias("avg_minutes_to_complete"),
            round_ratio(F.max("seconds"), 60, 1).alias("max_minutes_to_complete"),
            round_ratio(F.sum("same_day") * 100, F.count(F.lit(1)), 2).alias("same_day_pct"),
        )
    )


def resumed_listening_share(fact: DataFrame) -> DataFrame:
    """Per podcast, lifetime sessions whose events span more than one UTC date.

    Lifetime sessions are dated by their first event, so listening resumed on later days is
    credited to the first day; this sizes that effect: sessions, resumed sessions, their share
    (2 places) and the minutes listened in resumed sessions (2 places).
    """
    resumed = utc_date(F.col("session_end")) > F.col("session_date")
    return (
        fact.filter(F.col("podcast_id").isNotNull())
        .groupBy("podcast_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(resumed).alias("resumed_sessions"),
            _minutes(F.sum(F.when(resumed, F.col("total_listen_duration")).otherwise(0))).alias("resumed_listen_minutes"),
        )
        .withColumn("resumed_pct", round_ratio(F.col("resumed_sessions") * 100, F.col("sessions"), 2))
        .select("podcast_id", "sessions", "resumed_sessions", "resumed_pct", "resumed_listen_minutes")
    )
