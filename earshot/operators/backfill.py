"""Backfill: rebuild a range of session dates of a date-partitioned fact.

Other refreshes, delivery by delivery, are in :mod:`earshot.operators.refresh`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.session import checkpoint_dir
from earshot.sources.tables import TableStore

BACKFILL_COLUMNS = (
    "session_key",
    "user_id",
    "episode_id",
    "session_date",
    "session_start",
    "session_end",
    "total_listen_duration",
    "completed_episode",
    "listen_through_rate",
    "engagement_score",
)


def backfill(store: TableStore, name: str, rebuilt_fact: DataFrame, start: dt.date, end: dt.date) -> None:
    """Replace the ``session_date`` partitions from ``start`` to ``end`` of a date-partitioned fact.

    ``rebuilt_fact`` is the fact recomputed from the complete event history, so sessions whose
    events lie partly outside the range are right. Dates in the range that end up with no
    sessions are overwritten with an empty partition; dates outside the range are not touched.
    """
    in_range = F.col("session_date").between(F.lit(start), F.lit(end))
    checkpoint_dir(rebuilt_fact.sparkSession)
    # Kept once: the write and the list of its dates both read it.
    fresh = rebuilt_fact.filter(in_range).select(*BACKFILL_COLUMNS).checkpoint()
    store.replace_partitions(name, fresh, ["session_date"])
    # Dates of the range (a parameter-bounded list) that held rows before but have none now.
    stored_dates = {r[0] for r in store.read(name).filter(in_range).select("session_date").distinct().collect()}
    fresh_dates = {r[0] for r in fresh.select("session_date").distinct().collect()}
    empty = fresh.limit(0).drop("session_date")
    for day in sorted(stored_dates - fresh_dates):
        empty.write.mode("overwrite").parquet(f"{store.path(name)}/session_date={day.isoformat()}")
