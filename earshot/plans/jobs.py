"""Jobs that read the raw tables of a delivery folder and return their result as a DataFrame.

Every job takes ``(spark, source_dir)``: ``source_dir`` holds ``event_logs``, ``event_updates``,
``users`` and ``episodes`` as Parquet. Jobs that build tables replace them in the session's warehouse
and return the stored table. Jobs that carry tables through several deliveries, or keep them by a stream,
begin them in a folder of their own. The clock is fixed per run (:class:`earshot.config.Clock`), never
read from the wall.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.config import DEFAULT_CLOCK, Clock
from earshot.operators import approx, forecast, profiles, quality, refresh, related, releases, reports, search, sessions, sittings, staging
from earshot.operators.backfill import BACKFILL_COLUMNS, backfill
from earshot.operators.refresh import CurrentMarts
from earshot.plans import deliveries, marts
from earshot.plans.model import ListeningModel
from earshot.session import new_progress_dir, new_run_dir, use_utc, warehouse_dir
from earshot.sources.raw import RawSources
from earshot.sources.tables import TableStore, clustered, publish_views, stored
from earshot.sources.warehouse import Warehouse
from earshot.streaming import jobs as streaming


def model_for(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK, events: str = "event_logs") -> ListeningModel:
    """The listening model over one delivery folder (events from ``events``)."""
    use_utc(spark)
    raw = RawSources(spark, source_dir)
    if events == "event_logs":
        raw_events = raw.event_logs()
    elif events == "event_updates":
        raw_events = raw.event_updates()
    else:  # both deliveries: the complete event log
        raw_events = raw.event_logs().unionByName(raw.event_updates())
    return ListeningModel(raw_events, raw.users(), raw.episodes(), clock)


def tables(spark: SparkSession) -> Warehouse:
    """The stored tables of this session's warehouse, replaced by each run that builds them."""
    return Warehouse(spark, f"{warehouse_dir(spark)}/earshot/tables")


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, job))


# --- Ingest and staging ------------------------------------------------------------------------


def ingest_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the raw event delivery unchanged, read with its declared text schema."""
    use_utc(spark)
    return tables(spark).replace("raw_event_logs", RawSources(spark, source_dir).event_logs())


def quarantine_invalid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store accepted events for staging and rejected rows with their first broken rule.

    The table ``event_validation`` reports how many rows were accepted and how many broke each rule.
    """
    use_utc(spark)
    raw = RawSources(spark, source_dir).event_logs()
    accepted, rejected = staging.quarantine(raw)
    change = tables(spark).change()
    change.write("stg_events", accepted)
    change.write("quarantined_events", rejected)
    outcomes = change.read("stg_events").select(F.lit("accepted").alias("outcome")).unionByName(change.read("quarantined_events").select(F.col("reason").alias("outcome")))
    change.write("event_validation", outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count")))
    change.commit()
    return change.read("quarantined_events")


def stg_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid playback events with typed time and duration, published as `stg_events`."""
    model = model_for(spark, source_dir)
    publish_views({"stg_events": model.stg_events})
    return model.stg_events


def clean_events_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged events without the rows whose time text could not be read."""
    use_utc(spark)
    return staging.clean_events_parsed(RawSources(spark, source_dir).event_logs())


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed user catalogue rows (strict signup dates), published as `stg_users`."""
    model = model_for(spark, source_dir)
    publish_views({"stg_users": model.stg_users})
    return model.stg_users


def stg_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed episode catalogue rows (trimmed titles, strict lengths), published as `stg_episodes`."""
    model = model_for(spark, source_dir)
    publish_views({"stg_episodes": model.stg_episodes})
    return model.stg_episodes


def publish_relations_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging and intermediate relations; returns each name with its row count."""
    model = model_for(spark, source_dir)
    names = publish_views(model.relations())
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("relation"), "row_count")
              for n in names]
    return reduce(DataFrame.unionByName, counts)


# --- Intermediate relations -----------------------------------------------------------------


def events_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct events paired with every catalogue row of their episode (unknown episodes kept)."""
    return model_for(spark, source_dir).events_enriched


def dedupe_events_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged events deduplicated on user, episode, time and type, keeping the largest duration."""
    return sessions.dedupe_events_by_key(model_for(spark, source_dir).stg_events)


def session_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime sessions: one per user and episode (and catalogue version) over all time."""
    return model_for(spark, source_dir).session_metrics


def daily_session_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sessions: one per user, episode and UTC event date."""
    return model_for(spark, source_dir).daily_session_metrics


# --- Marts -------------------------------------------------------------------------------------


def build_dim_users(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Store and return the user dimension (days since signup, lifecycle cohort)."""
    return tables(spark).replace(marts.DIM_USERS, model_for(spark, source_dir, clock).dim_users)


def build_dim_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the episode dimension (minutes, length category)."""
    return tables(spark).replace(marts.DIM_EPISODES, model_for(spark, source_dir).dim_episodes)


def _stored_fact(spark: SparkSession, sessions: DataFrame, name: str) -> DataFrame:
    change = tables(spark).change()
    marts.write_fact(change, sessions, name)
    change.commit()
    return change.read(name)


def build_fact_listening_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the lifetime session fact."""
    return _stored_fact(spark, model_for(spark, source_dir).session_metrics, marts.FACT)


def build_daily_user_activity(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Store all marts, and return the daily one, built from the stored fact and user dimension."""
    change = tables(spark).change()
    marts.write_marts(model_for(spark, source_dir, clock), change)
    change.commit()
    return change.read(marts.DAILY)


def build_marts(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Rebuild all four marts and publish them and the intermediate relations; returns row counts."""
    return marts.build_marts(model_for(spark, source_dir, clock), tables(spark))


def fact_listening_sessions_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the session fact at daily grain."""
    return _stored_fact(spark, model_for(spark, source_dir).daily_session_metrics, "fact_listening_sessions_daily")


def daily_user_activity_daily_grain(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """The daily mart built from daily-grain sessions (listening credited to its own day)."""
    return model_for(spark, source_dir, clock).daily_activity_daily_grain


# --- Reports -----------------------------------------------------------------------------------


def top_episodes_past_7_days(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK, days: int = 7) -> DataFrame:
    """The ten episodes with most completed sessions dated from ``days`` before the analysis date to that date."""
    m = model_for(spark, source_dir, clock)
    return reports.top_episodes(m.fact, m.dim_episodes, clock.analysis_date, days=days, k=10)


def listen_through_rate_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, users, episodes, minutes and listen-through rates per country, best first."""
    m = model_for(spark, source_dir)
    return reports.listen_through_rate_by_country(m.fact, m.dim_users)


def power_users_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct power users per day plus two summary rows (shares of users and user-days)."""
    return reports.power_users_analysis(model_for(spark, source_dir).daily_activity)


def additional_insights(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Podcast performance, cohort activity and engagement by length as labelled sections."""
    m = model_for(spark, source_dir, clock)
    return reports.additional_insights(m.fact, m.dim_episodes, m.daily_activity)


def country_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active users and mean session engagement per country, most engaged first."""
    m = model_for(spark, source_dir)
    return reports.country_engagement(m.fact, m.dim_users)


def episode_performance_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners, mean listen-through rate and completions per episode title."""
    m = model_for(spark, source_dir)
    return reports.episode_performance_dashboard(m.fact, m.dim_episodes)


def podcast_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reach, completions, mean rate and listening of podcasts with at least ten sessions."""
    m = model_for(spark, source_dir)
    return reports.podcast_performance(m.fact, m.dim_episodes, min_sessions=10)


def cohort_activity(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Active users, mean daily episodes and minutes, power-user days and user-days per cohort."""
    return reports.cohort_activity(model_for(spark, source_dir, clock).daily_activity)


def engagement_by_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, mean rate, completions and completion percentage per length category."""
    m = model_for(spark, source_dir)
    return reports.engagement_by_length(m.fact, m.dim_episodes)


def daily_listening_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active listeners, sessions, completions, minutes and power users per session date."""
    return reports.daily_listening_summary(model_for(spark, source_dir).fact)


def episode_age(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Days since release and content lifecycle stage of each catalogue episode."""
    return model_for(spark, source_dir, clock).episode_age


def episode_age_engagement(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Sessions, listeners, completions and mean rate per episode age category."""
    m = model_for(spark, source_dir, clock)
    return reports.episode_age_engagement(m.fact, m.episode_age)


def country_cohort_engagement(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Users, user-days, power-user days, mean daily score and minutes per country and cohort."""
    return reports.country_cohort_engagement(model_for(spark, source_dir, clock).daily_activity)


def user_listening_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime profile of each listener."""
    m = model_for(spark, source_dir)
    return reports.user_listening_summary(m.fact, m.daily_activity)


def podcast_daily_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners, sessions, completions and minutes per podcast and session date."""
    return reports.podcast_daily_listeners(model_for(spark, source_dir).fact)


def completion_funnel_by_episode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who reached, played and completed each episode."""
    return reports.completion_funnel_by_episode(model_for(spark, source_dir).fact)


def engagement_level_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-days per engagement level and date, with each level's share."""
    return reports.engagement_level_distribution(model_for(spark, source_dir).daily_activity)


def weekly_active_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners, sessions, completions and minutes per week starting Monday."""
    return reports.weekly_active_listeners(model_for(spark, source_dir).fact)


def signup_cohort_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active listeners and user-days per signup month and activity month."""
    m = model_for(spark, source_dir)
    m.distinct_events = sessions.dealt_events(m.stg_events)  # repeats of an event don't change who was active when
    return reports.signup_cohort_monthly_activity(m.daily_activity)


def top_podcasts_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three podcasts with most distinct listeners in each country."""
    m = model_for(spark, source_dir)
    return reports.top_podcasts_by_country(m.fact, m.dim_users, k=3)


def power_user_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest run of consecutive power-user days per user."""
    return reports.power_user_streaks(model_for(spark, source_dir).daily_activity)


def listening_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct events, listeners and listened seconds by UTC hour and event type."""
    return reports.listening_hour_profile(model_for(spark, source_dir).distinct_events)


def listen_through_rate_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per listen-through-rate tenth, over-listening and unknown lengths apart."""
    return reports.listen_through_rate_histogram(model_for(spark, source_dir).fact)


def episode_completion_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time from a session's first event to its first completion, per episode."""
    return reports.episode_completion_latency(model_for(spark, source_dir).distinct_events)


def resumed_listening_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per podcast, lifetime sessions resumed on a later day and their share."""
    return reports.resumed_listening_share(model_for(spark, source_dir).fact)


def episode_chart_history(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK, charts: int = 17) -> DataFrame:
    """Weekly top-ten charts up to the analysis date, with each entry's place a week before and weeks on the chart."""
    build_marts(spark, source_dir, clock)
    stored_tables = tables(spark)
    return reports.episode_chart_history(stored_tables.read(marts.FACT), stored_tables.read(marts.DIM_EPISODES), clock.analysis_date, charts)


def refresh_reports(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Rebuild the marts, run the six saved reports on them for one analysis date and store each result."""
    build_marts(spark, source_dir, clock)
    return marts.refresh_reports(tables(spark), clock)


# --- Suggestions for listeners -----------------------------------------------------------------


def _listened(model: ListeningModel) -> DataFrame:
    """Who had which type of event for which episode; small beside the events."""
    return stored(model.stg_events.select("event_type", "user_id", "episode_id").distinct())


def related_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten episodes whose completing audience overlaps most with each episode's own."""
    m = model_for(spark, source_dir)
    return related.related_episodes(related.completions(m.stg_events, m.stg_episodes))


def recommend_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five episodes new to each user, from those related to what the user completed."""
    m = model_for(spark, source_dir)
    listened = _listened(m)
    completed = stored(related.completions(listened, m.stg_episodes))
    return related.recommend_episodes(related.related_episodes(completed), completed, listened, m.stg_users)


def new_release_notifications(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Users to tell of a new episode: they completed others of the podcast and haven't touched this one."""
    m = model_for(spark, source_dir, clock)
    return releases.new_release_notifications(m.stg_events, m.stg_users, m.episode_age)


def choose_homepage_episodes(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Ten new episodes that together interest the most listeners, each adding as many new ones as possible."""
    m = model_for(spark, source_dir, clock)
    return releases.choose_homepage_episodes(related.completions(m.stg_events, m.stg_episodes), m.episode_age)


def build_episode_search_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the words of all episode titles with their episodes, most heard first."""
    m = model_for(spark, source_dir)
    return tables(spark).replace("episode_search_index", search.episode_search_index(m.stg_episodes, m.stg_events))


def build_listening_sittings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return when each listener sat down to listen, over all episodes, and to how much."""
    return tables(spark).replace("listening_sittings", sittings.listening_sittings(model_for(spark, source_dir).distinct_events))


def forecast_listener_returns(spark: SparkSession, source_dir: str, forecast_date: dt.date = dt.date(2024, 4, 17)) -> DataFrame:
    """How likely each recently active listener is to come back within two weeks of the forecast date."""
    return forecast.listener_returns(model_for(spark, source_dir).stg_events, forecast_date)


# --- Profiles and audits -----------------------------------------------------------------------


def event_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of each event type among staged events."""
    return profiles.event_type_mix(model_for(spark, source_dir).stg_events)


def episode_length_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact count, minimum, quartiles and maximum of episode length in minutes."""
    return profiles.episode_length_profile(model_for(spark, source_dir).dim_episodes)


def raw_event_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, empty, padded and distinct texts of each raw event column."""
    use_utc(spark)
    return profiles.raw_event_profile(RawSources(spark, source_dir).event_logs())


def unknown_ids_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event user and episode ids missing from the catalogues, with their events."""
    m = model_for(spark, source_dir)
    return profiles.unknown_ids_report(m.stg_events, m.stg_users, m.stg_episodes)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys of the catalogues and the fact, with occurrences and row versions."""
    m = model_for(spark, source_dir)
    return profiles.duplicate_key_report(m.stg_users, m.stg_episodes, m.fact)


def orphan_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions whose user or episode is missing from its dimension."""
    m = model_for(spark, source_dir)
    return profiles.orphan_sessions(m.fact, m.dim_users, m.dim_episodes)


def future_events(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Staged events stamped after the run clock."""
    return profiles.future_events(model_for(spark, source_dir, clock).stg_events, clock.now)


def implausible_listen_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions with a listen-through rate above 50."""
    return profiles.implausible_listen_rates(model_for(spark, source_dir).fact, limit=50.0)


def source_freshness(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Latest plausible event time, its age at the run clock and a stale flag."""
    return profiles.source_freshness(model_for(spark, source_dir, clock).stg_events, clock.now)


def listen_time_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total listening seconds through enrichment, both session grains and the daily mart."""
    m = model_for(spark, source_dir)
    return profiles.listen_time_reconciliation(
        m.events_enriched, m.session_metrics, m.daily_session_metrics, m.daily_activity
    )


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """A new delivery sized by event date: rows, re-sent rows, new rows, touched sessions."""
    logs = model_for(spark, source_dir)
    updates = model_for(spark, source_dir, events="event_updates")
    return profiles.late_event_report(logs.stg_events, updates.stg_events)


# --- Approximate statistics --------------------------------------------------------------------


def approx_unique_listeners_per_episode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct listeners per episode (HyperLogLog)."""
    return approx.approx_unique_listeners_per_episode(model_for(spark, source_dir).stg_events)


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active listeners per event date (HyperLogLog)."""
    return approx.approx_daily_active_users(model_for(spark, source_dir).stg_events)


def approx_episode_length_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate length quartiles with exact count, minimum and maximum."""
    return approx.approx_episode_length_quartiles(model_for(spark, source_dir).dim_episodes)


def approx_listen_rate_quantiles_by_podcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate listen-through-rate quartiles per podcast."""
    return approx.approx_listen_rate_quantiles_by_podcast(model_for(spark, source_dir).fact)


# --- Data quality ------------------------------------------------------------------------------


def check_staging_quality(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """The declared checks on the three staging relations, graded pass or fail."""
    m = model_for(spark, source_dir, clock)
    return quality.staging_checks(m.stg_events, m.stg_users, m.stg_episodes, clock.now)


def check_intermediate_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared checks on enriched events and session metrics, graded pass or fail."""
    m = model_for(spark, source_dir)
    return quality.intermediate_checks(m.events_enriched, m.session_metrics)


def check_mart_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared checks on the dimensions and the fact, including relationships."""
    m = model_for(spark, source_dir)
    return quality.mart_checks(m.dim_users, m.dim_episodes, m.fact)


def run_quality_checks(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK, relation: str | None = None) -> DataFrame:
    """The test run: build all relations, evaluate the 45 checks, store the results and return them.

    With ``relation`` only what that relation needs is built, and only its results are returned and stored. A run with
    a failing check also gives the warning :class:`earshot.operators.quality.QualityCheckFailed` ('warn' doesn't fail it).
    """
    change = tables(spark).change()
    m = model_for(spark, source_dir, clock)
    if relation is None:
        m.materialize_events(change)
        marts.write_marts(m, change)
        built = {name: change.read(name) for name in marts.MARTS}
        metrics = built[marts.FACT].select(*sessions.SESSION_COLUMNS)  # stored with the fact
    else:
        built = {marts.DIM_USERS: m.dim_users, marts.DIM_EPISODES: m.dim_episodes, marts.FACT: m.fact}
        metrics = m.session_metrics
    relations = m.staged() | {"int_events_enriched": quality.enriched_kinds(m.distinct_events, m.stg_episodes), "int_session_metrics": metrics} | built
    wanted = [name for name in quality.CHECKS if relation in (None, name)]
    change.write("quality_results", reduce(DataFrame.unionByName, (quality.check(name, relations, clock.now) for name in wanted)))
    change.commit()
    results = change.read("quality_results")
    quality.warn_of_failures(results)
    return results


# --- Incremental maintenance -------------------------------------------------------------------

BACKFILL_START = dt.date(2024, 4, 1)
BACKFILL_END = dt.date(2024, 4, 30)


def _new_warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, job))


def _refreshed(spark: SparkSession, source_dir: str, job: str, daily: bool) -> CurrentMarts:
    """Marts built from event_logs, then refreshed with event_updates."""
    logs = model_for(spark, source_dir)
    kept = CurrentMarts(_new_warehouse(spark, job), logs.stg_episodes, logs.dim_users)
    for delivery in ("event_logs", "event_updates"):
        kept.take(model_for(spark, source_dir, events=delivery).distinct_events, delivery, daily)
    return kept


def merge_event_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store event_logs as distinct typed events, then add those of event_updates that aren't stored yet."""
    warehouse = _new_warehouse(spark, "merge_event_deliveries")
    for delivery in ("event_logs", "event_updates"):
        change = warehouse.change()
        refresh.merge_events(change, model_for(spark, source_dir, events=delivery).distinct_events)
        change.commit(delivery)
    return refresh.stored_events(warehouse)


def refresh_sessions_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact from event_logs, then refresh only the sessions event_updates touches."""
    kept = _refreshed(spark, source_dir, "refresh_sessions_incremental", daily=False)
    return kept.fact.read(kept.warehouse)


def refresh_daily_activity_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts from event_logs, then refresh the user-days event_updates changes."""
    kept = _refreshed(spark, source_dir, "refresh_daily_activity_incremental", daily=True)
    return kept.daily.read(kept.warehouse)


def _processed(spark: SparkSession, source_dir: str, job: str, clock: Clock) -> DataFrame:
    """Failure and row counts after event_updates arrived in a warehouse that held event_logs."""
    warehouse = _new_warehouse(spark, job)
    for delivery in ("event_logs", "event_updates"):
        deliveries.process_delivery(warehouse, model_for(spark, source_dir, clock, events=delivery), delivery)
    return warehouse.read(deliveries.COUNTS)


def process_event_delivery(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Take a new delivery in, refresh the marts and check everything; rows and check status of each relation."""
    return deliveries.relation_states(_processed(spark, source_dir, "process_event_delivery", clock))


def refresh_quality_checks(spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """All check results after a new delivery, beside those before it, without checking the history again."""
    return deliveries.check_results(_processed(spark, source_dir, "refresh_quality_checks", clock))


def backfill_session_dates(
    spark: SparkSession, source_dir: str, start: dt.date = BACKFILL_START, end: dt.date = BACKFILL_END
) -> DataFrame:
    """Store the fact from event_logs by session date, then rebuild one date range from both deliveries."""
    store = _store(spark, "backfill_session_dates")
    name = "fact_by_session_date"
    by_date = clustered(model_for(spark, source_dir).session_metrics, ["session_date"])
    store.write(name, sessions.session_fact(by_date).select(*BACKFILL_COLUMNS), ["session_date"], gather=False)
    rebuilt = model_for(spark, source_dir, events="both").fact
    backfill(store, name, rebuilt, start, end)
    return store.read(name).select(*BACKFILL_COLUMNS)


# --- Streaming ---------------------------------------------------------------------------------


def _feed(spark: SparkSession, source_dir: str, files_per_batch: int, *deliveries: str) -> DataFrame:
    use_utc(spark)
    return streaming.read_feed(spark, streaming.delivery_path(source_dir, *deliveries or ("event_logs",)), files_per_batch)


def stream_clean_events(
    spark: SparkSession, source_dir: str, files_per_batch: int = streaming.FILES_PER_BATCH
) -> DataFrame:
    """Distinct typed events of the feed, stored micro-batch by micro-batch."""
    return streaming.clean_events_stream(
        _feed(spark, source_dir, files_per_batch), _new_warehouse(spark, "stream_clean_events"), new_progress_dir(spark, "stream_clean_events")
    )


def stream_session_metrics(
    spark: SparkSession, source_dir: str, files_per_batch: int = streaming.FILES_PER_BATCH
) -> DataFrame:
    """Lifetime sessions kept current from the feed, upserted by session group."""
    m = model_for(spark, source_dir)
    kept = streaming.sessions_stream(
        _feed(spark, source_dir, files_per_batch), m.stg_episodes, m.dim_users, _new_warehouse(spark, "stream_session_metrics"),
        new_progress_dir(spark, "stream_session_metrics"), daily=False,
    )
    return kept.fact.read(kept.warehouse).select(*sessions.SESSION_COLUMNS)


def stream_daily_user_activity(
    spark: SparkSession, source_dir: str, files_per_batch: int = streaming.FILES_PER_BATCH
) -> DataFrame:
    """The daily user activity mart kept current from the feed."""
    m = model_for(spark, source_dir)
    kept = streaming.sessions_stream(
        _feed(spark, source_dir, files_per_batch), m.stg_episodes, m.dim_users, _new_warehouse(spark, "stream_daily_user_activity"),
        new_progress_dir(spark, "stream_daily_user_activity"), daily=True,
    )
    return kept.daily.read(kept.warehouse)


def stream_event_counts_per_window(
    spark: SparkSession, source_dir: str, files_per_batch: int = streaming.FILES_PER_BATCH
) -> DataFrame:
    """Distinct events and listeners per five-minute window and event type, from the feed."""
    return streaming.event_counts_stream(
        _feed(spark, source_dir, files_per_batch), _new_warehouse(spark, "stream_event_counts_per_window"),
        new_progress_dir(spark, "stream_event_counts_per_window"),
    )


def stream_quality_counts(
    spark: SparkSession, source_dir: str, files_per_batch: int = streaming.FILES_PER_BATCH
) -> DataFrame:
    """Running accepted and rejected counts per outcome, from the feed."""
    return streaming.quality_counts_stream(
        spark, _feed(spark, source_dir, files_per_batch), _store(spark, "stream_quality_counts"),
        new_progress_dir(spark, "stream_quality_counts"),
    )


def stream_future_event_alerts(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK, files_per_batch: int = streaming.FILES_PER_BATCH
) -> DataFrame:
    """Alerts for events stamped after the run clock, appended as they arrive."""
    return streaming.future_event_alerts_stream(
        spark, _feed(spark, source_dir, files_per_batch), clock.now, _store(spark, "stream_future_event_alerts"),
        new_progress_dir(spark, "stream_future_event_alerts"),
    )


def stream_daily_sessions_watermarked(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK, files_per_batch: int = streaming.FILES_PER_BATCH
) -> DataFrame:
    """Daily sessions finalised behind a one-day event-time watermark."""
    m = model_for(spark, source_dir)
    return streaming.daily_sessions_watermarked_stream(
        _feed(spark, source_dir, files_per_batch), m.stg_episodes, clock.now, _new_warehouse(spark, "stream_daily_sessions_watermarked"),
        new_progress_dir(spark, "stream_daily_sessions_watermarked"),
    )


def stream_sessions_with_restart(
    spark: SparkSession, source_dir: str, files_per_batch: int = streaming.FILES_PER_BATCH
) -> DataFrame:
    """The session fact kept by a stream that stops after event_logs and resumes with event_updates.

    Both runs share one progress folder, so the second reads only what the first has not.
    """
    m = model_for(spark, source_dir)
    warehouse, progress = _new_warehouse(spark, "stream_sessions_with_restart"), new_progress_dir(spark, "stream_sessions_with_restart")
    for deliveries in (("event_logs",), ("event_logs", "event_updates")):
        feed = _feed(spark, source_dir, files_per_batch, *deliveries)
        kept = streaming.sessions_stream(feed, m.stg_episodes, m.dim_users, warehouse, progress)
    return kept.fact.read(kept.warehouse)
