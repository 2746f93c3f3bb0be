"""New releases and the listeners they concern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.sources.tables import broadcast_if_small, stored


def new_releases(episode_age: DataFrame, max_age: int = 14) -> DataFrame:
    """Distinct ``podcast_id, episode_id`` released up to ``max_age`` days ago; future and unknown dates don't count."""
    return episode_age.where(F.col("days_since_release").between(0, max_age)).select("podcast_id", "episode_id").distinct()


def new_release_notifications(stg_events: DataFrame, stg_users: DataFrame, episode_age: DataFrame, max_age: int = 14) -> DataFrame:
    """``user_id, podcast_id, episode_id, completed_episodes``: catalogued users to tell of a new release.

    They completed other episodes of its podcast and have no event for it. Few podcasts have a new release, so the
    events of all others go before anything is shuffled; what remains answers both questions.
    """
    new = new_releases(episode_age, max_age)
    concerned = episode_age.select("podcast_id", "episode_id").distinct().join(new.select("podcast_id").distinct(), "podcast_id", "left_semi")
    heard = (stg_events.join(broadcast_if_small(concerned.select("episode_id").distinct()), "episode_id", "left_semi")
             .groupBy("user_id", "episode_id").agg(F.max(F.col("event_type") == "complete").alias("completed")))
    fans = (heard.where("completed").join(concerned, "episode_id").groupBy("user_id", "podcast_id").agg(F.count(F.lit(1)).alias("completed_episodes"))
            .join(stg_users.select("user_id").distinct(), "user_id", "left_semi"))
    return (fans.join(new, "podcast_id").join(heard.select("user_id", "episode_id"), ["user_id", "episode_id"], "left_anti")
            .select("user_id", "podcast_id", "episode_id", "completed_episodes"))


def choose_homepage_episodes(completed: DataFrame, episode_age: DataFrame, places: int = 10, max_age: int = 14) -> DataFrame:
    """``place, podcast_id, episode_id, audience, new_listeners, reached_listeners``: a line-up of new releases.

    A release interests the users who completed another episode of its podcast; ``completed`` holds distinct
    ``user_id, episode_id``. Each place goes to the release that adds most users to those already reached, then to
    the larger audience, then to the smaller ids; places that would add nobody stay empty.

    A user counts towards all releases of a podcast, except one that is all they completed of it. So users are kept
    once per podcast with that exception, and counted by both; each place takes one count, and the users it reached
    go before the next.
    """
    new = stored(new_releases(episode_age, max_age))
    catalogue = episode_age.select("podcast_id", "episode_id").distinct().join(new.select("podcast_id").distinct(), "podcast_id", "left_semi")
    fans = stored(completed.join(catalogue, "episode_id").groupBy("user_id", "podcast_id").agg(F.count(F.lit(1)).alias("n"), F.min("episode_id").alias("one"))
                  .select("user_id", "podcast_id", F.when(F.col("n") == 1, F.col("one")).alias("only")))

    def interested(left: DataFrame) -> DataFrame:
        by_exception = left.groupBy("podcast_id", "only").agg(F.count(F.lit(1)).alias("users"))
        exceptions = by_exception.where("only IS NOT NULL").select("podcast_id", F.col("only").alias("episode_id"), F.col("users").alias("less"))
        total = by_exception.groupBy("podcast_id").agg(F.sum("users").alias("users"))
        return new.join(total, "podcast_id").join(exceptions, ["podcast_id", "episode_id"], "left").select("podcast_id", "episode_id", (F.col("users") - F.coalesce("less", F.lit(0))).alias("users"))

    audience = stored(interested(fans).withColumnRenamed("users", "audience"))
    chosen, reached = [], 0
    for place in range(1, places + 1):
        best = (interested(fans).where("users > 0").join(audience, ["podcast_id", "episode_id"])
                .orderBy(F.desc("users"), F.desc("audience"), "episode_id", "podcast_id").first())
        if best is None:
            break
        reached += best.users
        chosen.append((place, best.podcast_id, best.episode_id, best.audience, best.users, reached))
        gone = fans.where((F.col("podcast_id") == best.podcast_id) & ~F.col("only").eqNullSafe(F.lit(best.episode_id))).select("user_id")
        fans = stored(fans.join(gone, "user_id", "left_anti"))
    return episode_age.sparkSession.createDataFrame(chosen, "place int, podcast_id string, episode_id string, audience long, new_listeners long, reached_listeners long")
