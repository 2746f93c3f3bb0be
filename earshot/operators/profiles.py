"""Profiles and audits of inputs and built relations.

Distributions are computed with grouped aggregates. Exact order statistics (episode length
quartiles) are read from a histogram of distinct lengths with cumulative counts, so only one row
per distinct length -- bounded by the length domain, not by the catalogue size -- is ordered.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.parsing import utc_date, utc_instant
from earshot.functions.rounding import round_ratio
from earshot.sources.tables import broadcast_if_small, stored

RAW_EVENT_COLUMNS = ("event_type", "user_id", "episode_id", "timestamp", "duration")


def event_type_mix(stg_events: DataFrame) -> DataFrame:
    """Rows and percentage share (1 place) of each event type among staged events."""
    per_type = stg_events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    # At most four types: the total is a window over a tiny relation.
    total = F.sum("events").over(Window.partitionBy())
    return per_type.withColumn("share_pct", round_ratio(F.col("events") * 100, total, 1))


def _length_minutes(seconds: Column) -> Column:
    return round_ratio(seconds, 60, 1)


def episode_length_profile(dim_episodes: DataFrame) -> DataFrame:
    """Count, minimum, quartiles (sorted value at 0-based index floor(n*p)) and maximum, in minutes."""
    hist = (
        dim_episodes.filter(F.col("duration_seconds").isNotNull())
        .groupBy(F.col("duration_seconds").alias("seconds"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    running = Window.orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("through", F.sum("copies").over(running)).withColumn(
        "n", F.sum("copies").over(Window.partitionBy())
    )

    def at_fraction(num: int, den: int) -> Column:
        # Smallest length whose cumulative count passes index floor(n * num / den).
        index = F.floor(F.col("n") * num / F.lit(den))
        return F.min(F.when(F.col("through") > index, F.col("seconds")))

    agg = hist.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("episodes"),
        F.min("seconds").alias("s_min"),
        at_fraction(1, 4).alias("s_q1"),
        at_fraction(1, 2).alias("s_q2"),
        at_fraction(3, 4).alias("s_q3"),
        F.max("seconds").alias("s_max"),
    )
    return agg.select(
        "episodes",
        _length_minutes(F.col("s_min")).alias("min_minutes"),
        _length_minutes(F.col("s_q1")).alias("q1_minutes"),
        _length_minutes(F.col("s_q2")).alias("median_minutes"),
        _length_minutes(F.col("s_q3")).alias("q3_minutes"),
        _length_minutes(F.col("s_max")).alias("max_minutes"),
    )


def raw_event_profile(raw_events: DataFrame) -> DataFrame:
    """Rows, NULLs, empty texts, padded texts and distinct values of each raw event column."""
    stacked = raw_events.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_EVENT_COLUMNS])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    value = F.col("value")
    padded = (value != "") & (value != F.regexp_replace(value, r"^\s+|\s+$", ""))
    return stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(value == "").alias("empty_count"),
        F.count_if(padded).alias("padded_count"),
        F.count_distinct(value).alias("distinct_values"),
    )


def unknown_ids_report(stg_events: DataFrame, stg_users: DataFrame, stg_episodes: DataFrame) -> DataFrame:
    """Event ids the catalogues do not know, with their events and first and last times.

    Events are aggregated per id before the anti join, so the join sees one row per id.
    """

    def unknown(kind: str, col: str, catalogue: DataFrame) -> DataFrame:
        per_id = stg_events.groupBy(F.col(col).alias("id_value")).agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
        known = catalogue.select(F.col(col).alias("id_value")).distinct()
        return per_id.join(known, "id_value", "left_anti").select(
            F.lit(kind).alias("id_kind"), "id_value", "events", "first_seen", "last_seen"
        )

    return unknown("user", "user_id", stg_users).unionByName(unknown("episode", "episode_id", stg_episodes))


def duplicate_key_report(stg_users: DataFrame, stg_episodes: DataFrame, fact: DataFrame) -> DataFrame:
    """Every key occurring on two or more rows, with its occurrences and distinct row versions.

    Repeated keys are few and are found first; only their rows are compared in full.
    """

    def repeated(relation: str, key: str, df: DataFrame) -> DataFrame:
        keys = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n >= 2").select(key)
        versions = df.join(broadcast_if_small(keys), key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        return (
            versions.groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("copies").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(relation).alias("relation"), F.lit(key).alias("key_column"), "key_value", "occurrences",
                    "distinct_rows")
        )

    return reduce(
        DataFrame.unionByName,
        [
            repeated("stg_users", "user_id", stg_users),
            repeated("stg_episodes", "episode_id", stg_episodes),
            repeated("fact_listening_sessions", "session_key", fact),
        ],
    )


def orphan_sessions(fact: DataFrame, dim_users: DataFrame, dim_episodes: DataFrame) -> DataFrame:
    """Sessions whose user or episode is missing from its dimension."""
    users = dim_users.select("user_id").distinct().withColumn("user_known", F.lit(True))
    episodes = dim_episodes.select("episode_id").distinct().withColumn("episode_known", F.lit(True))
    flagged = (
        fact.select("session_key", "user_id", "episode_id", "session_date")
        .join(users, "user_id", "left")
        .join(episodes, "episode_id", "left")
    )
    user_missing = F.col("user_id").isNotNull() & F.col("user_known").isNull()
    episode_missing = F.col("episode_id").isNotNull() & F.col("episode_known").isNull()
    missing = (
        F.when(user_missing & episode_missing, F.lit("both"))
        .when(user_missing, F.lit("user"))
        .when(episode_missing, F.lit("episode"))
    )
    return flagged.select("session_key", "user_id", "episode_id", "session_date", missing.alias("missing")).filter(
        F.col("missing").isNotNull()
    )


FUTURE_EVENT_MESSAGE = "Future event found"
IMPLAUSIBLE_RATE_MESSAGE = "Invalid listen-through rate"


def future_events(stg_events: DataFrame, now: dt.datetime) -> DataFrame:
    """Staged events stamped after the run clock."""
    return stg_events.filter(F.col("event_timestamp") > utc_instant(now)).select(
        F.lit(FUTURE_EVENT_MESSAGE).alias("error_message"), "user_id", "episode_id", "event_timestamp"
    )


def implausible_listen_rates(fact: DataFrame, limit: float = 50.0) -> DataFrame:
    """Sessions whose listen-through rate exceeds ``limit`` (50 means 5,000%)."""
    return fact.filter(F.col("listen_through_rate") > F.lit(limit)).select(
        F.lit(IMPLAUSIBLE_RATE_MESSAGE).alias("error_message"),
        "session_key",
        "user_id",
        "episode_id",
        "listen_through_rate",
    )


def source_freshness(stg_events: DataFrame, now: dt.datetime, max_age: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Latest plausible event time, its age at ``now``, a stale flag and the count of future events."""
    ts = F.col("event_timestamp")
    now_ts = utc_instant(now)
    agg = stg_events.agg(
        F.max(F.when(ts <= now_ts, ts)).alias("latest_event_timestamp"),
        F.count_if(ts > now_ts).alias("events_after_now"),
    )
    # Whole seconds: the microsecond difference (never negative here) truncated.
    age = F.floor((F.unix_micros(now_ts) - F.unix_micros(F.col("latest_event_timestamp"))) / F.lit(1_000_000))
    return agg.select(
        "latest_event_timestamp",
        age.cast("long").alias("age_seconds"),
        F.coalesce(age > F.lit(int(max_age.total_seconds())), F.lit(True)).alias("is_stale"),
        "events_after_now",
    )


def listen_time_reconciliation(
    events_enriched: DataFrame, lifetime: DataFrame, daily_sessions: DataFrame, daily_mart: DataFrame
) -> DataFrame:
    """Total listening seconds through enrichment, both session grains and the daily mart."""
    listened = F.when(
        F.col("event_type").isin("play", "complete"), F.coalesce(F.col("event_duration"), F.lit(0))
    ).otherwise(0)
    totals = [
        ("events_listen_seconds", events_enriched.select(listened.cast("long").alias("v"))),
        ("lifetime_listen_seconds", lifetime.select(F.col("total_listen_duration").alias("v"))),
        ("daily_listen_seconds", daily_sessions.select(F.col("total_listen_duration").alias("v"))),
        ("mart_listen_seconds", daily_mart.select(F.col("total_daily_listen_duration").alias("v"))),
    ]
    # One aggregate over the four tagged inputs gives all totals in one row.
    tagged = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("source"), "v") for name, df in totals])
    cols = [name for name, _ in totals]
    row = tagged.agg(
        *[F.coalesce(F.sum(F.when(F.col("source") == c, F.col("v"))), F.lit(0)).cast("long").alias(c) for c in cols]
    )
    return row.select(
        *cols,
        ((F.col(cols[0]) == F.col(cols[1])) & (F.col(cols[1]) == F.col(cols[2]))).alias("balanced"),
        (F.col("mart_listen_seconds") - F.col("lifetime_listen_seconds")).alias("mart_excess_seconds"),
    )


def late_event_report(stg_logs: DataFrame, stg_updates: DataFrame) -> DataFrame:
    """Size a new delivery by event date: rows, re-sent rows, new rows and touched sessions.

    Of the history only sessions that the delivery has events of matter; they are kept once and asked twice.
    Re-sent detection is a null-safe join on the five typed values; touched sessions are new rows whose
    (user, episode) already has events.
    """
    cols = ["event_type", "user_id", "episode_id", "event_timestamp", "duration_seconds"]
    delivered = stg_updates.select("user_id", "episode_id").distinct()
    known = stored(stg_logs.select(*cols).join(delivered, ["user_id", "episode_id"], "left_semi").select(*cols).distinct()).withColumn("resent", F.lit(True))
    cond = [stg_updates[c].eqNullSafe(known[c]) for c in cols]
    marked = stg_updates.join(known, cond, "left").select(
        *[stg_updates[c] for c in cols], F.coalesce(known["resent"], F.lit(False)).alias("resent")
    )
    pairs = known.select("user_id", "episode_id").distinct().withColumn("existing", F.lit(True))
    marked = marked.join(pairs, ["user_id", "episode_id"], "left").withColumn(
        "event_date", utc_date(F.col("event_timestamp"))
    )
    touched = F.when(~F.col("resent") & F.col("existing").isNotNull(), F.struct("user_id", "episode_id"))
    return marked.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("update_rows"),
        F.count_if(F.col("resent")).alias("resent_rows"),
        F.count_if(~F.col("resent")).alias("new_rows"),
        F.count_distinct(touched).alias("touched_sessions"),
    )
