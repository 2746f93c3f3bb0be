"""The model run: build and store the four marts, and report from them.

Dimensions and the fact are computed from the raw inputs and stored; the daily mart is then
computed from the *stored* fact and user dimension, so its plan starts from compact Parquet
rather than re-running the event pipeline. The fact is partitioned by session date, so a report on
some days reads only those. Staging and intermediate relations are published by name for ad hoc SQL
and are not stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.config import Clock
from earshot.operators import reports
from earshot.operators.activity import daily_user_activity
from earshot.operators.sessions import session_fact
from earshot.plans.model import ListeningModel
from earshot.sources.tables import clustered, publish_views
from earshot.sources.warehouse import Change, Warehouse

DIM_USERS = "dim_users"
DIM_EPISODES = "dim_episodes"
FACT = "fact_listening_sessions"
DAILY = "mart_daily_user_activity"
MARTS = (DIM_USERS, DIM_EPISODES, FACT, DAILY)


def write_fact(change: Change, sessions: DataFrame, name: str = FACT) -> None:
    """Write the fact of some sessions by date. They are gathered first, so its keys, rates and scores aren't shuffled."""
    change.write(name, session_fact(clustered(sessions, ["session_date"])), ["session_date"], gather=False)


def write_marts(model: ListeningModel, change: Change) -> None:
    """Write all four marts; they replace the earlier ones together when the change is committed."""
    change.write(DIM_USERS, model.dim_users)
    change.write(DIM_EPISODES, model.dim_episodes)
    write_fact(change, model.session_metrics)
    change.write(DAILY, daily_user_activity(change.read(FACT), change.read(DIM_USERS)))


def build_marts(model: ListeningModel, warehouse: Warehouse) -> DataFrame:
    """Replace all four marts, publish them and the intermediate relations by name; returns (relation, row_count)."""
    change = warehouse.change()
    write_marts(model, change)
    change.commit()
    publish_views(model.relations() | {name: change.read(name) for name in MARTS})
    return reduce(DataFrame.unionByName, (_count(name, change.read(name)) for name in MARTS))


def _count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")


def refresh_reports(warehouse: Warehouse, clock: Clock) -> DataFrame:
    """Run all saved reports on the stored marts, replace the stored results together, and count their rows.

    Returns ``report, analysis_date, row_count``, also for empty reports.
    """
    users, episodes, fact, daily = (warehouse.read(name) for name in MARTS)
    results = {
        "top_episodes_past_7_days": reports.top_episodes(fact, episodes, clock.analysis_date),
        "listen_through_rate_by_country": reports.listen_through_rate_by_country(fact, users),
        "power_users_analysis": reports.power_users_analysis(daily),
        "additional_insights": reports.additional_insights(fact, episodes, daily),
        "country_engagement": reports.country_engagement(fact, users),
        "episode_performance_dashboard": reports.episode_performance_dashboard(fact, episodes),
    }
    change = warehouse.change()
    for name, report in results.items():
        change.write(name, report)
    change.commit()
    return reduce(DataFrame.unionByName, (_count(name, change.read(name)) for name in results)).select(
        F.col("relation").alias("report"), F.lit(clock.analysis_date).alias("analysis_date"), "row_count")
