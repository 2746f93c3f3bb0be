"""A small hand-checked delivery: three users, four episodes, thirteen events.

All rows are made up for the tests. Expected values were worked out by hand from the rules.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from earshot.sources.raw import EPISODES_SCHEMA, EVENTS_SCHEMA, USERS_SCHEMA

USERS = [
    ("u1", "2024-02-01", "DE"),   # 90 days before 2024-05-01: Recent
    ("u2", "2024-01-31", "DE"),   # 91 days: Growing
    ("u3", "", "US"),             # no signup date: Unknown
    (None, "2024-01-01", "FR"),   # no id: dropped
]

EPISODES = [
    ("e1", "p1", " Pilot ", "2024-04-17", "2400"),  # title trimmed, Medium, Fresh
    ("e2", "p1", "Second", "2024-04-16", "600"),    # Short, Current
    ("e3", "p2", "Third", "2024", "0"),             # release text and length unusable
    ("e4", "", "Fourth", "2024-01-01", "4500"),     # no podcast: dropped
]

EVENTS = [
    ("play", "u1", "e1", "2024-04-24 10:00:00", "600"),
    ("play", "u1", "e1", "2024-04-24 10:00:00", "600"),      # exact repeat
    ("play", "u1", "e1", "2024-04-24 10:00:00", "300"),      # differs only in duration
    ("complete", "u1", "e1", "2024-04-25 10:00:00", "1800"), # next day, same lifetime session
    ("pause", "u1", "e2", "2024-04-24 11:00:00", None),       # no listening
    ("play", "u1", "e3", "2024-04-24 12:00:00", "120"),      # episode of unknown length
    ("play", "u2", "e2", "2024-04-23 23:59:59", "60"),       # starts before the window
    ("complete", "u2", "e2", "2024-04-24 00:00:01", "540"),  # completes inside it
    ("complete", "u9", "e2", "2024-05-01 08:00:00", "300"),  # user missing from the catalogue
    ("play", "u3", "e1", "not-a-time", "60"),                # kept with a NULL time
    ("play", "u3", "e2", "malformed-date", "60"),            # dropped
    ("PLAY", "u3", "e2", "2024-04-26 09:00:00", "60"),       # dropped: case matters
    ("seek", "", "e1", "2024-04-26 09:00:00", None),         # dropped: no user
]

UPDATES = [
    ("play", "u2", "e2", "2024-04-22 08:00:00", "30"),       # late event: u2/e2 now starts earlier
    ("complete", "u9", "e2", "2024-05-01 08:00:00", "300"),  # re-sent verbatim
    ("play", "u1", "e1", "2024-04-24T10:00:00Z", "600"),     # same instant, other format
]


def write_delivery(spark: SparkSession, folder: str) -> str:
    spark.createDataFrame(EVENTS, EVENTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/event_logs.parquet")
    spark.createDataFrame(UPDATES, EVENTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/event_updates.parquet"
    )
    spark.createDataFrame(USERS, USERS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/users.parquet")
    spark.createDataFrame(EPISODES, EPISODES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/episodes.parquet"
    )
    return folder
