"""How likely listeners are to come back.

Listeners differ mostly in how often they listen and how long they have been away. For the forecast date and
for some earlier dates whose following weeks are known, active listeners are sorted into classes by both. The
share of a class that came back then is the chance that a listener of this class comes back now; small classes
lean towards the share of all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.parsing import utc_date

#: Days of history that count, days within which a listener was active, and days within which they may return.
HISTORY, ACTIVE, AHEAD = 84, 28, 14
#: Listeners of average behaviour that every class is thought to hold besides its own.
PRIOR = 20


def listener_returns(stg_events: DataFrame, forecast_date: dt.date, days_back: Sequence[int] = (14, 17, 20)) -> DataFrame:
    """``user_id, last_active_date, return_probability`` of each user active in the :data:`ACTIVE` days before the date.

    The chance is that of any event in the :data:`AHEAD` days from ``forecast_date`` on. Nothing dated then or later
    is looked at. ``days_back`` says how long before it the known cases begin, at least :data:`AHEAD` days each.
    Without any known case, every chance is one half.
    """
    assert min(days_back) >= AHEAD, "what followed an earlier date must lie before the forecast date"
    day = F.datediff("event_date", F.lit(forecast_date))
    days = stg_events.select("user_id", utc_date(F.col("event_timestamp")).alias("event_date")).where(F.col("event_date") < F.lit(forecast_date)).distinct().withColumn("day", day)
    columns = []
    for back in (0, *days_back):
        before = F.col("day") < -back
        columns += [F.max(F.when(before, F.col("day"))).alias(f"last_{back}"), F.count_if(before & (F.col("day") >= -back - HISTORY)).alias(f"days_{back}"),
                    F.max((F.col("day") >= -back) & (F.col("day") < -back + AHEAD)).alias(f"returned_{back}")]
    users = days.groupBy("user_id").agg(*columns)

    def active(back: int) -> DataFrame:
        away = -F.col(f"last_{back}") - back
        # Steps of half a power of two: one day more or less matters little to those who listen often.
        return users.where(away <= ACTIVE).select("user_id", F.date_add(F.lit(forecast_date), F.col(f"last_{back}")).alias("last_active_date"), F.floor((away - 1) / 7).alias("weeks_away"),
                                                  F.ceil(2 * F.log2(F.col(f"days_{back}") + 1)).alias("habit"), F.col(f"returned_{back}").cast("int").alias("returned"))

    known = reduce(DataFrame.union, (active(back) for back in days_back))
    classes = known.groupBy("weeks_away", "habit").agg(F.count(F.lit(1)).alias("n"), F.sum("returned").alias("returned"))  # a few dozen
    n, returned = classes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("returned"), F.lit(0))).first()
    share = (returned + 1) / (n + 2)
    chance = (F.coalesce("returned", F.lit(0)) + PRIOR * share) / (F.coalesce("n", F.lit(0)) + PRIOR)
    return active(0).drop("returned").join(classes, ["weeks_away", "habit"], "left").select("user_id", "last_active_date", chance.alias("return_probability"))
