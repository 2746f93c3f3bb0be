"""Approximate statistics for logs too large for exact distinct counts or sorts.

Both sketches are mergeable aggregation buffers, so Spark computes them with partial aggregation
per task and merges the small buffers after the shuffle; no group's values are gathered in one
place.

* Listeners per episode use HyperLogLog sketches that list the values of small groups, so that
  counts of up to a few hundred are exact; listeners per day use ``approx_count_distinct`` with a
  relative standard deviation of 1%.
* Quantiles use ``percentile_approx`` with accuracy 10,000: the returned value is an actual input
  value whose rank is within n/10,000 of the requested rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.parsing import utc_date
from earshot.functions.rounding import round_ratio

DISTINCT_RSD = 0.01

#: Logarithm of the sketch's registers per episode; it counts small groups exactly.
SKETCH_BITS = 14

QUANTILE_ACCURACY = 10_000


def minutes(seconds):
    return round_ratio(seconds, 60, 1)


def approx_unique_listeners_per_episode(stg_events: DataFrame) -> DataFrame:
    return stg_events.groupBy("episode_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))).alias("unique_listeners_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_daily_active_users(stg_events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        stg_events.filter(F.col("event_timestamp").isNotNull())
        .groupBy(utc_date(F.col("event_timestamp")).alias("event_date"))
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("long").alias("active_users_estimate"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def approx_episode_length_quartiles(dim_episodes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    seconds = F.col("duration_seconds")
    agg = dim_episodes.filter(seconds.isNotNull()).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.min(seconds).alias("s_min"),
        F.percentile_approx(seconds, [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max(seconds).alias("s_max"),
    )
    return agg.select(
        "episodes",
        minutes(F.col("s_min")).alias("min_minutes"),
        minutes(F.col("q")[0]).alias("q1_minutes"),
        minutes(F.col("q")[1]).alias("median_minutes"),
        minutes(F.col("q")[2]).alias("q3_minutes"),
        minutes(F.col("s_max")).alias("max_minutes"),
    )


def approx_listen_rate_quantiles_by_podcast(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rate = F.col("listen_through_rate")
    return (
        fact.filter(F.col("podcast_id").isNotNull())
        .groupBy("podcast_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.percentile_approx(rate, [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        .select(
            "podcast_id",
            "sessions",
            F.col("q")[0].alias("q1_rate"),
            F.col("q")[1].alias("median_rate"),
            F.col("q")[2].alias("q3_rate"),
        )
    )
