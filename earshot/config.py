"""Run parameters shared by every job.

The jobs never read the wall clock: the analysis date, the ``as_of`` date used for ages and
cohorts, and the ``now`` instant used by freshness and future-event checks are passed in.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Clock:
    """Fixed clock of one run."""

    analysis_date: dt.date = dt.date(2024, 5, 1)
    as_of: dt.date = dt.date(2024, 5, 1)
    now: dt.datetime = dt.datetime(2024, 5, 2, 0, 0, 0)  # UTC, naive


DEFAULT_CLOCK = Clock()

# Event types that count as playback events.
EVENT_TYPES = ("play", "pause", "seek", "complete")

# Timestamp text that the event feed uses for a known-bad value.
MALFORMED_TIMESTAMP = "malformed-date"
