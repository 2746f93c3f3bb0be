"""DuckDB SQL stating what the jobs return, used to check them on small deliveries.

Each constant is one query over the raw tables ``event_logs``, ``event_updates``, ``users`` and
``episodes`` (registered as views under those names). The statements are written the plain way
-- pairing events with catalogue rows before grouping, pairing facts with dimension rows before
aggregating -- so they check the shortcuts the Spark plans take. Rounding uses the same exact
integer rule as the jobs: n/d to p places, half away from zero.
"""

from __future__ import annotations

_EDGE = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)||chr(160)"


def _r(n: str, d: str, p: int) -> str:
    """SQL for n/d rounded half away from zero to p places, as DOUBLE (NULL when d is 0)."""
    s = 10**p
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
        f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END) * "
        f"((2 * abs(CAST(({n}) AS HUGEINT)) * {s} + abs(CAST(({d}) AS HUGEINT))) // "
        f"(2 * abs(CAST(({d}) AS HUGEINT)))) END)::DOUBLE / {s}.0"
    )


def _units(x: str, p: int) -> str:
    return f"CAST(round(({x}) * {10**p}) AS BIGINT)"


def _mean_rounded(x: str, p: int, out: int) -> str:
    return _r(f"sum({_units(x, p)})", f"count({x}) * {10**p}", out)


def _stg_events(table: str) -> str:
    t2 = (
        "CASE WHEN regexp_matches(\"timestamp\", '^\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}:\\d{2}$') "
        "THEN replace(\"timestamp\", '/', '-') ELSE \"timestamp\" END"
    )
    return f"""
    SELECT event_type, user_id, episode_id,
      CASE WHEN regexp_matches(t2, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})?$')
        THEN try_cast(regexp_replace(t2, '(Z|[+-]\\d{{2}}:\\d{{2}})$', '') AS TIMESTAMP)
             - to_minutes(CAST(CASE WHEN regexp_matches(t2, '[+-]\\d{{2}}:\\d{{2}}$')
                 THEN (CASE WHEN substr(t2, length(t2) - 5, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(t2, length(t2) - 4, 2) AS INTEGER) * 60 + CAST(substr(t2, length(t2) - 1, 2) AS INTEGER))
                 ELSE 0 END AS BIGINT))
      END AS event_timestamp,
      CASE WHEN isfinite(try_cast(trim(duration) AS DOUBLE))
            AND round(try_cast(trim(duration) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
        THEN CAST(round(try_cast(trim(duration) AS DOUBLE)) AS INTEGER) END AS duration_seconds
    FROM (SELECT *, {t2} AS t2 FROM {table})
    WHERE user_id IS NOT NULL AND user_id <> '' AND episode_id IS NOT NULL AND episode_id <> ''
      AND event_type IN ('play', 'pause', 'seek', 'complete')
      AND "timestamp" IS NOT NULL AND "timestamp" <> '' AND "timestamp" <> 'malformed-date'
    """


def _sessions(source: str, daily: bool) -> str:
    date_key = ", event_date" if daily else ""
    session_date = "event_date" if daily else "CAST(min(event_timestamp) AS DATE)"
    secs = "((epoch_us({x}) - epoch_us({x}) % 1000000) // 1000000)"
    return f"""
    SELECT user_id, episode_id, episode_title, podcast_id, episode_total_duration,
      min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
      {secs.format(x='max(event_timestamp)')} - {secs.format(x='min(event_timestamp)')} AS session_duration_seconds,
      count_if(event_type = 'play') AS play_events, count_if(event_type = 'pause') AS pause_events,
      count_if(event_type = 'seek') AS seek_events, count_if(event_type = 'complete') AS complete_events,
      CAST(sum(CASE WHEN event_type IN ('play', 'complete') THEN coalesce(event_duration, 0) ELSE 0 END) AS BIGINT)
        AS total_listen_duration,
      max(CASE WHEN event_type = 'complete' THEN 1 ELSE 0 END) AS completed_episode,
      {session_date} AS session_date
    FROM {source}
    GROUP BY user_id, episode_id, episode_title, podcast_id, episode_total_duration{date_key}
    """


def _fact(sessions: str) -> str:
    inter = "(complete_events * 2 + play_events + pause_events + seek_events)"
    ph = "'_dbt_utils_surrogate_key_null_'"
    return f"""
    SELECT md5(coalesce(CAST(user_id AS VARCHAR), {ph}) || '-' || coalesce(CAST(episode_id AS VARCHAR), {ph})
               || '-' || coalesce(CAST(session_date AS VARCHAR), {ph})) AS session_key,
      user_id, episode_id, episode_title, podcast_id, episode_total_duration, session_start, session_end,
      session_duration_seconds, {_r('session_duration_seconds', '60', 2)} AS session_duration_minutes,
      play_events, pause_events, seek_events, complete_events, total_listen_duration,
      {_r('total_listen_duration', '60', 2)} AS total_listen_minutes, completed_episode,
      CASE WHEN total_listen_duration > 0 AND episode_total_duration > 0
        THEN {_r('total_listen_duration', 'episode_total_duration', 4)} ELSE 0.0 END AS listen_through_rate,
      CASE WHEN total_listen_duration > 0
        THEN {_r(f'7 * total_listen_duration + 180 * {inter}', '600', 2)} ELSE CAST({inter} AS DOUBLE) END
        AS engagement_score,
      session_date
    FROM {sessions}
    """


def _daily(fact: str) -> str:
    score_units = f"sum({_units('s.engagement_score', 2)})"
    return f"""
    SELECT s.user_id, s.session_date, u.country, u.signup_date, u.user_cohort,
      count(DISTINCT s.episode_id) AS episodes_listened, count(DISTINCT s.podcast_id) AS podcasts_listened,
      CAST(sum(s.total_listen_duration) AS BIGINT) AS total_daily_listen_duration,
      {_r('sum(s.total_listen_duration)', '60', 2)} AS total_daily_listen_minutes,
      CAST(sum(s.completed_episode) AS BIGINT) AS episodes_completed,
      {score_units} / 100.0 AS daily_engagement_score,
      count(DISTINCT s.session_key) AS total_sessions,
      CASE WHEN count(DISTINCT s.episode_id) >= 3 THEN 1 ELSE 0 END AS is_power_user_day,
      CASE WHEN {score_units} >= 2000 THEN 'High' WHEN {score_units} >= 1000 THEN 'Medium'
           WHEN {score_units} >= 500 THEN 'Low' ELSE 'Minimal' END AS daily_engagement_level
    FROM {fact} s LEFT JOIN dim_users u ON s.user_id = u.user_id
    GROUP BY s.user_id, s.session_date, u.country, u.signup_date, u.user_cohort
    """


def _model_ctes(events: str) -> str:
    return f"""
WITH
stg_events AS ({_stg_events(events)}),
stg_users AS (
  SELECT user_id, CASE WHEN signup_date IS NULL OR signup_date = '' THEN NULL ELSE CAST(signup_date AS DATE) END
    AS signup_date, country
  FROM users WHERE user_id IS NOT NULL AND user_id <> ''),
stg_episodes AS (
  SELECT episode_id, podcast_id, trim(title, {_EDGE}) AS title,
    CASE WHEN length(trim(release_date, {_EDGE})) >= 8 THEN trim(release_date, {_EDGE}) END AS release_date_str,
    CASE WHEN CAST(duration_seconds AS INTEGER) > 0 THEN CAST(duration_seconds AS INTEGER) END AS duration_seconds
  FROM episodes
  WHERE episode_id IS NOT NULL AND episode_id <> '' AND podcast_id IS NOT NULL AND podcast_id <> ''),
distinct_events AS (
  SELECT DISTINCT event_type, user_id, episode_id, event_timestamp, duration_seconds,
    CAST(event_timestamp AS DATE) AS event_date
  FROM stg_events),
int_events_enriched AS (
  SELECT e.user_id, e.episode_id, e.event_type, e.event_timestamp, e.duration_seconds AS event_duration,
    e.event_date, p.duration_seconds AS episode_total_duration, p.title AS episode_title, p.podcast_id
  FROM distinct_events e LEFT JOIN stg_episodes p ON e.episode_id = p.episode_id),
int_session_metrics AS ({_sessions('int_events_enriched', daily=False)}),
daily_session_metrics AS ({_sessions('int_events_enriched', daily=True)}),
dim_users AS (
  SELECT user_id, signup_date, country,
    CAST(date_diff('day', signup_date, DATE '2024-05-01') AS BIGINT) AS days_since_signup,
    CASE WHEN signup_date IS NULL THEN 'Unknown'
      WHEN date_diff('day', signup_date, DATE '2024-05-01') <= 90 THEN 'Recent (0-3 months)'
      WHEN date_diff('day', signup_date, DATE '2024-05-01') <= 180 THEN 'Growing (3-6 months)'
      WHEN date_diff('day', signup_date, DATE '2024-05-01') <= 365 THEN 'Loyal (6-12 months)'
      ELSE 'Champion (12+ months)' END AS user_cohort
  FROM stg_users),
dim_episodes AS (
  SELECT episode_id, podcast_id, title, release_date_str, duration_seconds,
    {_r('duration_seconds', '60', 2)} AS duration_minutes,
    CASE WHEN duration_seconds IS NULL THEN 'Unknown' WHEN duration_seconds < 2400 THEN 'Short (< 40 min)'
      WHEN duration_seconds < 3600 THEN 'Medium (40-60 min)' WHEN duration_seconds < 4500 THEN 'Long (60-75 min)'
      ELSE 'Extended (75+ min)' END AS duration_category
  FROM stg_episodes),
fact AS ({_fact('int_session_metrics')}),
fact_daily AS ({_fact('daily_session_metrics')}),
daily AS ({_daily('fact')}),
daily_daily_grain AS ({_daily('fact_daily')})
"""


MODEL_CTES = _model_ctes("event_logs")
BOTH_DELIVERIES = "(SELECT * FROM event_logs UNION ALL SELECT * FROM event_updates)"
UNION_CTES = _model_ctes(BOTH_DELIVERIES)


def _q(body: str, more_ctes: str = "") -> str:
    return MODEL_CTES + (f", {more_ctes}\n" if more_ctes else "") + body


STG_EVENTS_SQL = _q("SELECT * FROM stg_events")
STG_USERS_SQL = _q("SELECT * FROM stg_users")
STG_EPISODES_SQL = _q("SELECT * FROM stg_episodes")
CLEAN_EVENTS_PARSED_SQL = _q("SELECT * FROM stg_events WHERE event_timestamp IS NOT NULL")
EVENTS_ENRICHED_SQL = _q("SELECT * FROM int_events_enriched")
SESSION_METRICS_SQL = _q("SELECT * FROM int_session_metrics")
DAILY_SESSION_METRICS_SQL = _q("SELECT * FROM daily_session_metrics")
DIM_USERS_SQL = _q("SELECT * FROM dim_users")
DIM_EPISODES_SQL = _q("SELECT * FROM dim_episodes")
FACT_LISTENING_SESSIONS_SQL = _q("SELECT * FROM fact")
FACT_LISTENING_SESSIONS_DAILY_SQL = _q("SELECT * FROM fact_daily")
DAILY_USER_ACTIVITY_SQL = _q("SELECT * FROM daily")
DAILY_USER_ACTIVITY_DAILY_GRAIN_SQL = _q("SELECT * FROM daily_daily_grain")

DEDUPE_EVENTS_BY_KEY_SQL = _q("""
SELECT user_id, episode_id, event_timestamp, event_type, max(duration_seconds) AS duration_seconds,
  CAST(event_timestamp AS DATE) AS event_date
FROM stg_events GROUP BY user_id, episode_id, event_timestamp, event_type
""")

TOP_EPISODES_PAST_7_DAYS_SQL = _q(f"""
SELECT e.episode_id, e.title AS episode_title, e.podcast_id, count(*) AS total_completions,
  count(DISTINCT f.user_id) AS unique_completers,
  {_mean_rounded('f.listen_through_rate', 4, 4)} AS avg_listen_through_rate
FROM fact f JOIN dim_episodes e ON f.episode_id = e.episode_id
WHERE f.completed_episode = 1 AND f.session_date BETWEEN DATE '2024-05-01' - INTERVAL 7 DAY AND DATE '2024-05-01'
GROUP BY e.episode_id, e.title, e.podcast_id
ORDER BY total_completions DESC, episode_id ASC NULLS LAST, episode_title ASC NULLS LAST, podcast_id ASC NULLS LAST
LIMIT 10
""")

LISTEN_THROUGH_RATE_BY_COUNTRY_SQL = _q(f"""
SELECT u.country, count(DISTINCT f.session_key) AS total_sessions, count(DISTINCT f.user_id) AS unique_users,
  count(DISTINCT f.episode_id) AS unique_episodes,
  {_r('sum(f.total_listen_duration)', '60', 2)} AS total_listen_minutes,
  {_mean_rounded('f.listen_through_rate', 4, 4)} AS avg_session_listen_through_rate,
  CASE WHEN sum(f.episode_total_duration) > 0
    THEN {_r('sum(f.total_listen_duration)', 'sum(f.episode_total_duration)', 4)} ELSE 0.0 END
    AS overall_listen_through_rate
FROM fact f JOIN dim_users u ON f.user_id = u.user_id
GROUP BY u.country ORDER BY overall_listen_through_rate DESC, country ASC NULLS LAST
""")

POWER_USERS_ANALYSIS_SQL = _q(f"""
SELECT * FROM (
  SELECT 'Daily Power User Counts' AS metric_type, session_date, count(DISTINCT user_id) AS power_users_count,
    CAST(NULL AS DOUBLE) AS percentage
  FROM daily WHERE is_power_user_day = 1 GROUP BY session_date
  UNION ALL
  SELECT 'Summary Statistics', CAST(NULL AS DATE), count(DISTINCT CASE WHEN is_power_user_day = 1 THEN user_id END),
    {_r('100 * count(DISTINCT CASE WHEN is_power_user_day = 1 THEN user_id END)', 'count(DISTINCT user_id)', 2)}
  FROM daily
  UNION ALL
  SELECT 'Power User Days', CAST(NULL AS DATE), CAST(coalesce(sum(is_power_user_day), 0) AS BIGINT),
    {_r('100 * coalesce(sum(is_power_user_day), 0)', 'count(*)', 2)}
  FROM daily)
ORDER BY metric_type ASC NULLS LAST, session_date ASC NULLS LAST
""")

_PODCASTS = f"""
SELECT e.podcast_id, count(DISTINCT f.episode_id) AS total_episodes, count(DISTINCT f.user_id) AS unique_listeners,
  count(DISTINCT f.session_key) AS total_sessions, CAST(sum(f.completed_episode) AS BIGINT) AS total_completions,
  {_mean_rounded('f.listen_through_rate', 4, 4)} AS avg_listen_through_rate,
  CAST(sum(f.total_listen_duration) AS BIGINT) AS total_listen_duration
FROM fact f JOIN dim_episodes e ON f.episode_id = e.episode_id
GROUP BY e.podcast_id HAVING count(DISTINCT f.session_key) >= 10
"""
_COHORTS = f"""
SELECT user_cohort, count(DISTINCT user_id) AS users_in_cohort,
  {_r('sum(episodes_listened)', 'count(*)', 2)} AS avg_daily_episodes,
  {_mean_rounded('total_daily_listen_minutes', 2, 2)} AS avg_daily_listen_minutes,
  CAST(sum(is_power_user_day) AS BIGINT) AS power_user_days, count(*) AS total_user_days
FROM daily GROUP BY user_cohort
"""
_LENGTHS = f"""
SELECT e.duration_category, count(DISTINCT f.session_key) AS total_sessions,
  {_mean_rounded('f.listen_through_rate', 4, 4)} AS avg_listen_through_rate,
  CAST(sum(f.completed_episode) AS BIGINT) AS total_completions,
  {_r('100 * sum(f.completed_episode)', 'count(DISTINCT f.session_key)', 2)} AS completion_rate_pct
FROM fact f JOIN dim_episodes e ON f.episode_id = e.episode_id
GROUP BY e.duration_category
"""

PODCAST_PERFORMANCE_SQL = _q(_PODCASTS)
COHORT_ACTIVITY_SQL = _q(_COHORTS)
ENGAGEMENT_BY_LENGTH_SQL = _q(_LENGTHS)

ADDITIONAL_INSIGHTS_SQL = _q(f"""
SELECT * FROM (
  SELECT 'Podcast Performance' AS analysis_type, podcast_id AS category, total_episodes AS metric_1,
    CAST(unique_listeners AS DOUBLE) AS metric_2, avg_listen_through_rate AS metric_3 FROM ({_PODCASTS})
  UNION ALL
  SELECT 'User Cohort Analysis', user_cohort, users_in_cohort, avg_daily_episodes, avg_daily_listen_minutes
  FROM ({_COHORTS})
  UNION ALL
  SELECT 'Engagement by Episode Length', duration_category, total_sessions, avg_listen_through_rate,
    completion_rate_pct FROM ({_LENGTHS}))
ORDER BY analysis_type ASC NULLS LAST, category ASC NULLS LAST
""")

COUNTRY_ENGAGEMENT_SQL = _q(f"""
SELECT u.country, count(DISTINCT f.user_id) AS active_users,
  sum({_units('f.engagement_score', 2)})::DOUBLE / (count(*) * 100.0) AS avg_engagement
FROM fact f JOIN dim_users u ON f.user_id = u.user_id
GROUP BY u.country ORDER BY avg_engagement DESC, country ASC NULLS LAST
""")

EPISODE_PERFORMANCE_DASHBOARD_SQL = _q(f"""
SELECT e.title, count(DISTINCT f.user_id) AS unique_listeners,
  sum({_units('f.listen_through_rate', 4)})::DOUBLE / (count(*) * 10000.0) AS avg_completion_rate,
  CAST(sum(f.completed_episode) AS BIGINT) AS total_completions
FROM fact f JOIN dim_episodes e ON f.episode_id = e.episode_id
GROUP BY e.title ORDER BY unique_listeners DESC, title ASC NULLS LAST
""")

DAILY_LISTENING_SUMMARY_SQL = _q(f"""
SELECT f.session_date, count(DISTINCT f.user_id) AS active_users, count(*) AS sessions,
  CAST(sum(f.completed_episode) AS BIGINT) AS completions,
  {_r('sum(f.total_listen_duration)', '60', 2)} AS listen_minutes,
  (SELECT count(*) FROM (SELECT user_id FROM fact g WHERE g.session_date IS NOT DISTINCT FROM f.session_date
     GROUP BY user_id HAVING count(DISTINCT episode_id) >= 3)) AS power_users
FROM fact f GROUP BY f.session_date
""")

EPISODE_AGE_SQL = _q("""
SELECT episode_id, podcast_id, title, release_date,
  CAST(date_diff('day', release_date, DATE '2024-05-01') AS BIGINT) AS days_since_release,
  CASE WHEN release_date IS NULL THEN 'Unknown'
    WHEN date_diff('day', release_date, DATE '2024-05-01') <= 14 THEN 'Fresh (0-2 weeks)'
    WHEN date_diff('day', release_date, DATE '2024-05-01') <= 60 THEN 'Current (2-8 weeks)'
    WHEN date_diff('day', release_date, DATE '2024-05-01') <= 180 THEN 'Catalog (2-6 months)'
    ELSE 'Archive (6+ months)' END AS episode_age_category
FROM (SELECT *, CASE WHEN regexp_matches(release_date_str, '^\\d{4}-\\d{2}-\\d{2}([ T].*)?$')
    THEN try_cast(substr(release_date_str, 1, 10) AS DATE) END AS release_date FROM stg_episodes)
""")

EVENT_TYPE_MIX_SQL = _q(f"""
SELECT event_type, count(*) AS events, {_r('100 * count(*)', '(SELECT count(*) FROM stg_events)', 1)} AS share_pct
FROM stg_events GROUP BY event_type
""")

EPISODE_LENGTH_PROFILE_SQL = _q(more_ctes="""
s AS (SELECT duration_seconds AS x, row_number() OVER (ORDER BY duration_seconds) - 1 AS i,
             count(*) OVER () AS n FROM dim_episodes WHERE duration_seconds IS NOT NULL)""", body=f"""
SELECT (SELECT count(*) FROM s) AS episodes,
  {_r('(SELECT min(x) FROM s)', '60', 1)} AS min_minutes,
  {_r('(SELECT x FROM s WHERE i = floor(n / 4))', '60', 1)} AS q1_minutes,
  {_r('(SELECT x FROM s WHERE i = floor(n / 2))', '60', 1)} AS median_minutes,
  {_r('(SELECT x FROM s WHERE i = floor(3 * n / 4))', '60', 1)} AS q3_minutes,
  {_r('(SELECT max(x) FROM s)', '60', 1)} AS max_minutes
""")

COMPLETION_FUNNEL_BY_EPISODE_SQL = _q(f"""
SELECT episode_id, count(DISTINCT user_id) AS reached,
  count(DISTINCT CASE WHEN play_events > 0 THEN user_id END) AS players,
  count(DISTINCT CASE WHEN completed_episode = 1 THEN user_id END) AS completers,
  {_r('100 * count(DISTINCT CASE WHEN completed_episode = 1 THEN user_id END)', 'count(DISTINCT user_id)', 2)}
    AS completion_pct
FROM fact GROUP BY episode_id
""")

WEEKLY_ACTIVE_LISTENERS_SQL = _q(f"""
SELECT CAST(date_trunc('week', session_date) AS DATE) AS week_start, count(DISTINCT user_id) AS listeners,
  count(*) AS sessions, CAST(sum(completed_episode) AS BIGINT) AS completions,
  {_r('sum(total_listen_duration)', '60', 2)} AS listen_minutes
FROM fact WHERE session_date IS NOT NULL GROUP BY 1
""")

PODCAST_DAILY_LISTENERS_SQL = _q(f"""
SELECT podcast_id, session_date, count(DISTINCT user_id) AS listeners, count(*) AS sessions,
  CAST(sum(completed_episode) AS BIGINT) AS completions, {_r('sum(total_listen_duration)', '60', 2)} AS listen_minutes
FROM fact WHERE podcast_id IS NOT NULL GROUP BY podcast_id, session_date
""")

FUTURE_EVENTS_SQL = _q("""
SELECT 'Future event found' AS error_message, user_id, episode_id, event_timestamp
FROM stg_events WHERE event_timestamp > TIMESTAMP '2024-05-02 00:00:00'
""")

IMPLAUSIBLE_LISTEN_RATES_SQL = _q("""
SELECT 'Invalid listen-through rate' AS error_message, session_key, user_id, episode_id, listen_through_rate
FROM fact WHERE listen_through_rate > 50
""")

ORPHAN_SESSIONS_SQL = _q("""
SELECT session_key, user_id, episode_id, session_date,
  CASE WHEN um AND em THEN 'both' WHEN um THEN 'user' ELSE 'episode' END AS missing
FROM (SELECT f.*, user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL) AS um,
        episode_id NOT IN (SELECT episode_id FROM dim_episodes WHERE episode_id IS NOT NULL) AS em FROM fact f)
WHERE um OR em
""")

UNKNOWN_IDS_REPORT_SQL = _q("""
SELECT 'user' AS id_kind, user_id AS id_value, count(*) AS events, min(event_timestamp) AS first_seen,
  max(event_timestamp) AS last_seen
FROM stg_events WHERE user_id NOT IN (SELECT user_id FROM stg_users) GROUP BY user_id
UNION ALL
SELECT 'episode', episode_id, count(*), min(event_timestamp), max(event_timestamp)
FROM stg_events WHERE episode_id NOT IN (SELECT episode_id FROM stg_episodes) GROUP BY episode_id
""")

SOURCE_FRESHNESS_SQL = _q("""
SELECT latest AS latest_event_timestamp, age AS age_seconds, coalesce(age > 86400, true) AS is_stale,
  events_after_now
FROM (SELECT max(CASE WHEN event_timestamp <= TIMESTAMP '2024-05-02 00:00:00' THEN event_timestamp END) AS latest,
        (epoch_us(TIMESTAMP '2024-05-02 00:00:00') - epoch_us(max(CASE WHEN event_timestamp <= TIMESTAMP
          '2024-05-02 00:00:00' THEN event_timestamp END))) // 1000000 AS age,
        count_if(event_timestamp > TIMESTAMP '2024-05-02 00:00:00') AS events_after_now FROM stg_events)
""")

LISTENING_HOUR_PROFILE_SQL = _q("""
SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour_utc, event_type, count(*) AS events,
  count(DISTINCT user_id) AS listeners, CAST(sum(coalesce(duration_seconds, 0)) AS BIGINT) AS listened_seconds
FROM distinct_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
""")

COUNTRY_COHORT_ENGAGEMENT_SQL = _q(f"""
SELECT country, user_cohort, count(DISTINCT user_id) AS users, count(*) AS user_days,
  CAST(sum(is_power_user_day) AS BIGINT) AS power_user_days,
  {_mean_rounded('daily_engagement_score', 2, 2)} AS avg_daily_score,
  {_r('sum(total_daily_listen_duration)', '60', 2)} AS listen_minutes
FROM daily GROUP BY country, user_cohort
""")

ENGAGEMENT_LEVEL_DISTRIBUTION_SQL = _q(f"""
SELECT session_date, daily_engagement_level, count(*) AS user_days, count(DISTINCT user_id) AS users,
  {_r('100 * count(*)', 'sum(count(*)) OVER (PARTITION BY session_date)', 2)} AS share_pct
FROM daily GROUP BY session_date, daily_engagement_level
""")

SIGNUP_COHORT_MONTHLY_ACTIVITY_SQL = _q("""
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month,
  CAST(date_trunc('month', session_date) AS DATE) AS activity_month, count(DISTINCT user_id) AS active_users,
  count(DISTINCT (user_id, session_date)) AS user_days
FROM daily WHERE session_date IS NOT NULL GROUP BY 1, 2
""")

USER_LISTENING_SUMMARY_SQL = _q(f"""
SELECT f.user_id, count(*) AS sessions, count(DISTINCT f.episode_id) AS episodes,
  count(DISTINCT f.podcast_id) AS podcasts, CAST(sum(f.completed_episode) AS BIGINT) AS completions,
  {_r('sum(f.total_listen_duration)', '60', 2)} AS listen_minutes, min(f.session_date) AS first_session_date,
  max(f.session_date) AS last_session_date, count(DISTINCT f.session_date) AS active_days,
  coalesce(max(p.days), 0) AS power_user_days
FROM fact f LEFT JOIN (SELECT user_id, count(DISTINCT session_date) AS days FROM daily
  WHERE is_power_user_day = 1 GROUP BY user_id) p ON f.user_id = p.user_id
GROUP BY f.user_id
""")

EPISODE_AGE_ENGAGEMENT_SQL = _q(f"""
SELECT a.episode_age_category, count(DISTINCT f.session_key) AS sessions, count(DISTINCT f.user_id) AS listeners,
  CAST(sum(f.completed_episode) AS BIGINT) AS completions,
  {_mean_rounded('f.listen_through_rate', 4, 4)} AS avg_listen_through_rate
FROM fact f JOIN ({EPISODE_AGE_SQL.replace(MODEL_CTES, '')}) a ON f.episode_id = a.episode_id
GROUP BY a.episode_age_category
""")

LISTEN_THROUGH_RATE_HISTOGRAM_SQL = _q(f"""
SELECT bucket, count(*) AS sessions, count_if(completed_episode = 1) AS completed_sessions,
  {_r('100 * count(*)', '(SELECT count(*) FROM fact)', 2)} AS share_pct
FROM (SELECT *, CASE WHEN episode_total_duration IS NULL THEN 'unknown_length'
    WHEN listen_through_rate = 0 THEN 'zero' WHEN listen_through_rate >= 1 THEN '1.0+'
    ELSE printf('%.1f-%.1f', floor(round(listen_through_rate * 10000) / 1000) / 10,
                (floor(round(listen_through_rate * 10000) / 1000) + 1) / 10) END AS bucket FROM fact)
GROUP BY bucket
""")

TOP_PODCASTS_BY_COUNTRY_SQL = _q("""
SELECT country, CAST(rank AS INTEGER) AS rank, podcast_id, listeners, sessions FROM (
  SELECT country, podcast_id, listeners, sessions,
    row_number() OVER (PARTITION BY country ORDER BY listeners DESC, sessions DESC, podcast_id ASC) AS rank
  FROM (SELECT u.country, f.podcast_id, count(DISTINCT f.user_id) AS listeners, count(DISTINCT f.session_key) AS sessions
        FROM fact f JOIN dim_users u ON f.user_id = u.user_id WHERE f.podcast_id IS NOT NULL
        GROUP BY u.country, f.podcast_id))
WHERE rank <= 3
""")

POWER_USER_STREAKS_SQL = _q(more_ctes="""
d AS (SELECT DISTINCT user_id, session_date FROM daily WHERE is_power_user_day = 1 AND session_date IS NOT NULL),
runs AS (SELECT user_id, min(session_date) AS start, count(*) AS len FROM (
    SELECT *, session_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY session_date) AS INTEGER) AS g FROM d)
  GROUP BY user_id, g)""", body="""
SELECT user_id, CAST(sum(len) AS BIGINT) AS power_days, CAST(max(len) AS BIGINT) AS longest_streak,
  min(start) FILTER (WHERE len = max_len) AS streak_start
FROM (SELECT *, max(len) OVER (PARTITION BY user_id) AS max_len FROM runs) GROUP BY user_id
""")

RAW_EVENT_PROFILE_SQL = "SELECT column_name, count(*) AS rows, count_if(v IS NULL) AS null_count,\n" + \
    "  count_if(v = '') AS empty_count,\n" + \
    "  count_if(v <> '' AND v <> regexp_replace(v, '^\\s+|\\s+$', '', 'g')) AS padded_count,\n" + \
    "  count(DISTINCT v) AS distinct_values\nFROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, \"{c}\" AS v FROM event_logs"
        for c in ("event_type", "user_id", "episode_id", "timestamp", "duration")
    ) + ")\nGROUP BY column_name\n"

LISTEN_TIME_RECONCILIATION_SQL = _q("""
SELECT a AS events_listen_seconds, b AS lifetime_listen_seconds, c AS daily_listen_seconds,
  d AS mart_listen_seconds, a = b AND b = c AS balanced, d - b AS mart_excess_seconds
FROM (SELECT
  (SELECT CAST(coalesce(sum(CASE WHEN event_type IN ('play','complete') THEN coalesce(event_duration, 0) ELSE 0 END), 0) AS BIGINT) FROM int_events_enriched) AS a,
  (SELECT CAST(coalesce(sum(total_listen_duration), 0) AS BIGINT) FROM int_session_metrics) AS b,
  (SELECT CAST(coalesce(sum(total_listen_duration), 0) AS BIGINT) FROM daily_session_metrics) AS c,
  (SELECT CAST(coalesce(sum(total_daily_listen_duration), 0) AS BIGINT) FROM daily) AS d)
""")

MERGE_EVENT_DELIVERIES_SQL = UNION_CTES + "SELECT * FROM distinct_events"
REFRESH_SESSIONS_INCREMENTAL_SQL = UNION_CTES + "SELECT * FROM fact"
REFRESH_DAILY_ACTIVITY_INCREMENTAL_SQL = UNION_CTES + "SELECT * FROM daily"

_BACKFILL_COLS = ("session_key, user_id, episode_id, session_date, session_start, session_end, total_listen_duration, "
                  "completed_episode, listen_through_rate, engagement_score")
BACKFILL_SESSION_DATES_SQL = (
    f"SELECT {_BACKFILL_COLS} FROM ({MODEL_CTES} SELECT * FROM fact) "
    "WHERE session_date IS NULL OR session_date NOT BETWEEN DATE '2024-04-01' AND DATE '2024-04-30' "
    f"UNION ALL SELECT {_BACKFILL_COLS} FROM ({UNION_CTES} SELECT * FROM fact) "
    "WHERE session_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'"
)

LATE_EVENT_REPORT_SQL = f"""
WITH logs AS ({_stg_events('event_logs')}), upd AS ({_stg_events('event_updates')}),
marked AS (
  SELECT u.*, EXISTS (SELECT 1 FROM logs l WHERE l.event_type IS NOT DISTINCT FROM u.event_type
      AND l.user_id IS NOT DISTINCT FROM u.user_id AND l.episode_id IS NOT DISTINCT FROM u.episode_id
      AND l.event_timestamp IS NOT DISTINCT FROM u.event_timestamp
      AND l.duration_seconds IS NOT DISTINCT FROM u.duration_seconds) AS resent,
    EXISTS (SELECT 1 FROM logs l WHERE l.user_id = u.user_id AND l.episode_id = u.episode_id) AS existing
  FROM upd u)
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS update_rows, count_if(resent) AS resent_rows,
  count_if(NOT resent) AS new_rows,
  count(DISTINCT CASE WHEN NOT resent AND existing THEN (user_id, episode_id) END) AS touched_sessions
FROM marked GROUP BY 1
"""

STREAM_CLEAN_EVENTS_SQL = _q("SELECT * FROM distinct_events")

STREAM_EVENT_COUNTS_PER_WINDOW_SQL = _q("""
SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, event_timestamp) + INTERVAL 5 MINUTE AS window_end, event_type,
  count(*) AS events, count(DISTINCT user_id) AS listeners
FROM distinct_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3
""")

STREAM_QUALITY_COUNTS_SQL = _q("""
SELECT outcome, count(*) AS rows FROM (
  SELECT CASE WHEN user_id IS NULL OR user_id = '' THEN 'missing_user'
    WHEN episode_id IS NULL OR episode_id = '' THEN 'missing_episode'
    WHEN event_type IS NULL OR event_type NOT IN ('play', 'pause', 'seek', 'complete') THEN 'bad_event_type'
    WHEN "timestamp" IS NULL OR "timestamp" = '' OR "timestamp" = 'malformed-date' THEN 'missing_timestamp'
    ELSE 'accepted' END AS outcome FROM event_logs
  UNION ALL SELECT 'unparsed_timestamp' FROM stg_events WHERE event_timestamp IS NULL
  UNION ALL SELECT 'unparsed_duration' FROM (SELECT duration FROM event_logs
    WHERE user_id <> '' AND episode_id <> '' AND event_type IN ('play', 'pause', 'seek', 'complete')
      AND "timestamp" <> '' AND "timestamp" <> 'malformed-date' AND duration IS NOT NULL
      AND CASE WHEN isfinite(try_cast(trim(duration) AS DOUBLE))
               AND round(try_cast(trim(duration) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
          THEN false ELSE true END))
GROUP BY outcome
""")

EPISODE_COMPLETION_LATENCY_SQL = _q(f"""
SELECT episode_id, count(*) AS completed_sessions, {_r('sum(secs)', 'count(*) * 60', 1)} AS avg_minutes_to_complete,
  {_r('max(secs)', '60', 1)} AS max_minutes_to_complete,
  {_r('100 * count_if(CAST(completed AS DATE) = CAST(started AS DATE))', 'count(*)', 2)} AS same_day_pct
FROM (SELECT episode_id, started, completed,
        (epoch_us(completed) - epoch_us(completed) % 1000000) // 1000000
        - (epoch_us(started) - epoch_us(started) % 1000000) // 1000000 AS secs
      FROM (SELECT user_id, episode_id, min(event_timestamp) AS started,
              min(CASE WHEN event_type = 'complete' THEN event_timestamp END) AS completed
            FROM distinct_events WHERE event_timestamp IS NOT NULL GROUP BY user_id, episode_id)
      WHERE completed IS NOT NULL)
GROUP BY episode_id
""")

RESUMED_LISTENING_SHARE_SQL = _q(f"""
SELECT podcast_id, count(*) AS sessions, count_if(CAST(session_end AS DATE) > session_date) AS resumed_sessions,
  {_r('100 * count_if(CAST(session_end AS DATE) > session_date)', 'count(*)', 2)} AS resumed_pct,
  {_r('sum(CASE WHEN CAST(session_end AS DATE) > session_date THEN total_listen_duration ELSE 0 END)', '60', 2)}
    AS resumed_listen_minutes
FROM fact WHERE podcast_id IS NOT NULL GROUP BY podcast_id
""")


def _check_sql(relation: str, table: str, check: str) -> str:
    kind, _, col = check.partition(":")
    if kind == "not_null":
        n = f"(SELECT count_if({col} IS NULL) FROM {table})"
    elif kind == "unique":
        n = f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))"
    elif kind == "accepted_values":
        n = f"(SELECT count(DISTINCT {col}) FROM {table} WHERE {col} NOT IN ('play', 'pause', 'seek', 'complete'))"
    elif kind in ("positive", "positive_or_null"):
        n = f"(SELECT count_if({col} <= 0) FROM {table})"
    elif kind == "non_negative":
        n = f"(SELECT count_if({col} < 0) FROM {table})"
    elif kind == "at_most_50":
        n = f"(SELECT count_if({col} > 50) FROM {table})"
    elif kind == "no_future_events":
        n = f"(SELECT count_if(event_timestamp > TIMESTAMP '2024-05-02 00:00:00') FROM {table})"
    else:
        parent = "dim_users" if col == "user_id" else "dim_episodes"
        n = (f"(SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN "
             f"(SELECT {col} FROM {parent} WHERE {col} IS NOT NULL))")
    if check == "non_negative:listen_through_rate":
        status = "CASE WHEN failures >= 100 THEN 'warn' ELSE 'pass' END"
    else:
        status = "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END"
    return (f"SELECT relation, check_name, failures, {status} AS status FROM "
            f"(SELECT '{relation}' AS relation, '{check}' AS check_name, CAST({n} AS BIGINT) AS failures)")


_STAGING_CHECKS = [
    ("stg_events", "stg_events", c) for c in (
        "not_null:user_id", "not_null:episode_id", "not_null:event_timestamp", "not_null:event_type",
        "accepted_values:event_type", "positive_or_null:duration_seconds", "no_future_events")
] + [("stg_users", "stg_users", c) for c in ("not_null:user_id", "not_null:country", "unique:user_id")] + [
    ("stg_episodes", "stg_episodes", c) for c in (
        "not_null:episode_id", "not_null:duration_seconds", "unique:episode_id", "positive:duration_seconds")
]
_INTERMEDIATE_CHECKS = [
    ("int_events_enriched", "int_events_enriched", c) for c in (
        "not_null:user_id", "not_null:episode_id", "not_null:event_type", "not_null:event_timestamp",
        "not_null:episode_total_duration", "accepted_values:event_type", "positive:episode_total_duration")
] + [
    ("int_session_metrics", "int_session_metrics", c) for c in (
        "not_null:user_id", "not_null:episode_id", "not_null:session_start", "not_null:session_end",
        "not_null:session_duration_seconds", "not_null:total_listen_duration", "not_null:session_date",
        "non_negative:session_duration_seconds", "non_negative:total_listen_duration")
]
_MART_CHECKS = [("dim_users", "dim_users", c) for c in ("not_null:user_id", "not_null:country", "unique:user_id")] + [
    ("dim_episodes", "dim_episodes", c) for c in (
        "not_null:episode_id", "not_null:duration_seconds", "unique:episode_id", "positive:duration_seconds")
] + [
    ("fact_listening_sessions", "fact", c) for c in (
        "not_null:session_key", "not_null:user_id", "not_null:episode_id", "unique:session_key",
        "non_negative:listen_through_rate", "relationship:user_id", "relationship:episode_id",
        "at_most_50:listen_through_rate")
]

CHECK_STAGING_QUALITY_SQL = _q(" UNION ALL ".join(_check_sql(*c) for c in _STAGING_CHECKS))
CHECK_INTERMEDIATE_QUALITY_SQL = _q(" UNION ALL ".join(_check_sql(*c) for c in _INTERMEDIATE_CHECKS))
CHECK_MART_QUALITY_SQL = _q(" UNION ALL ".join(_check_sql(*c) for c in _MART_CHECKS))
RUN_QUALITY_CHECKS_SQL = _q(
    " UNION ALL ".join(_check_sql(*c) for c in _STAGING_CHECKS + _INTERMEDIATE_CHECKS + _MART_CHECKS)
)

DUPLICATE_KEY_REPORT_SQL = _q("""
SELECT 'stg_users' AS relation, 'user_id' AS key_column, user_id AS key_value, count(*) AS occurrences,
  count(DISTINCT (user_id, signup_date, country)) AS distinct_rows
FROM stg_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
UNION ALL
SELECT 'stg_episodes', 'episode_id', episode_id, count(*),
  count(DISTINCT (episode_id, podcast_id, title, release_date_str, duration_seconds))
FROM stg_episodes WHERE episode_id IS NOT NULL GROUP BY episode_id HAVING count(*) >= 2
UNION ALL
SELECT 'fact_listening_sessions', 'session_key', session_key, count(*), count(DISTINCT f)
FROM fact f WHERE session_key IS NOT NULL GROUP BY session_key HAVING count(*) >= 2
""")

INGEST_RAW_EVENTS_SQL = "SELECT event_type, user_id, episode_id, \"timestamp\", duration FROM event_logs"

QUARANTINE_INVALID_EVENTS_SQL = """
SELECT event_type, user_id, episode_id, "timestamp", duration,
  CASE WHEN user_id IS NULL OR user_id = '' THEN 'missing_user'
    WHEN episode_id IS NULL OR episode_id = '' THEN 'missing_episode'
    WHEN event_type IS NULL OR event_type NOT IN ('play', 'pause', 'seek', 'complete') THEN 'bad_event_type'
    WHEN "timestamp" IS NULL OR "timestamp" = '' OR "timestamp" = 'malformed-date' THEN 'missing_timestamp'
  END AS reason
FROM event_logs WHERE reason IS NOT NULL
"""

BUILD_MARTS_SQL = _q("""
SELECT 'dim_users' AS relation, count(*) AS row_count FROM dim_users
UNION ALL SELECT 'dim_episodes', count(*) FROM dim_episodes
UNION ALL SELECT 'fact_listening_sessions', count(*) FROM fact
UNION ALL SELECT 'mart_daily_user_activity', count(*) FROM daily
""")

_COMPLETIONS = f"""completions AS (
  SELECT DISTINCT user_id, episode_id FROM stg_events
  WHERE event_type = 'complete' AND trim(user_id, {_EDGE}) <> '' AND episode_id IN (SELECT episode_id FROM stg_episodes))"""

_RELATED = """audience AS (SELECT episode_id, count(*) AS n FROM completions GROUP BY episode_id),
shared AS (
  SELECT a.episode_id, b.episode_id AS related_episode_id, count(*) AS shared_listeners
  FROM completions a JOIN completions b ON a.user_id = b.user_id AND a.episode_id <> b.episode_id
  GROUP BY ALL HAVING count(*) >= 2),
alike AS (
  SELECT s.*, s.shared_listeners::DOUBLE / (a.n + b.n - s.shared_listeners) AS similarity
  FROM shared s JOIN audience a ON s.episode_id = a.episode_id JOIN audience b ON s.related_episode_id = b.episode_id),
related AS (
  SELECT episode_id, row_number() OVER (PARTITION BY episode_id
      ORDER BY similarity DESC, shared_listeners DESC, related_episode_id) AS rank,
    related_episode_id, shared_listeners, similarity
  FROM alike QUALIFY rank <= 10)"""

RELATED_EPISODES_SQL = f"{MODEL_CTES}, {_COMPLETIONS}, {_RELATED} SELECT * FROM related"

RECOMMEND_EPISODES_SQL = f"""{MODEL_CTES}, {_COMPLETIONS}, {_RELATED},
votes AS (
  SELECT c.user_id, r.related_episode_id AS episode_id, count(*) AS votes, max(r.similarity) AS best_similarity
  FROM completions c JOIN related r ON c.episode_id = r.episode_id
  WHERE c.user_id IN (SELECT user_id FROM stg_users)
    AND NOT EXISTS (SELECT 1 FROM stg_events e WHERE e.user_id = c.user_id AND e.episode_id = r.related_episode_id)
  GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, best_similarity DESC, episode_id) AS rank,
  episode_id, votes, best_similarity
FROM votes QUALIFY rank <= 5"""

EPISODE_CHART_HISTORY_SQL = _q("""
SELECT analysis_date, chart_rank, episode_id, episode_title, podcast_id, total_completions,
  (SELECT p.chart_rank FROM charts p WHERE p.analysis_date = c.analysis_date - INTERVAL 7 DAY
     AND p.episode_id = c.episode_id AND p.episode_title IS NOT DISTINCT FROM c.episode_title
     AND p.podcast_id IS NOT DISTINCT FROM c.podcast_id) AS previous_rank,
  (SELECT count(*) FROM charts p WHERE p.analysis_date <= c.analysis_date
     AND p.episode_id = c.episode_id AND p.episode_title IS NOT DISTINCT FROM c.episode_title
     AND p.podcast_id IS NOT DISTINCT FROM c.podcast_id) AS weeks_on_chart
FROM charts c
""", """charts AS (
  SELECT CAST(d AS DATE) AS analysis_date, row_number() OVER (PARTITION BY d
      ORDER BY count(*) DESC, e.episode_id NULLS LAST, e.title NULLS LAST, e.podcast_id NULLS LAST) AS chart_rank,
    e.episode_id, e.title AS episode_title, e.podcast_id, count(*) AS total_completions
  FROM generate_series(DATE '2024-01-10', DATE '2024-05-01', INTERVAL 7 DAY) g(d)
    JOIN fact f ON f.completed_episode = 1 AND f.session_date BETWEEN d - INTERVAL 7 DAY AND d
    JOIN dim_episodes e ON f.episode_id = e.episode_id
  GROUP BY d, e.episode_id, e.title, e.podcast_id QUALIFY chart_rank <= 10)""")

NEW_RELEASE_NOTIFICATIONS_SQL = f"""{MODEL_CTES},
ages AS ({EPISODE_AGE_SQL.replace(MODEL_CTES, '')}),
catalogue AS (SELECT DISTINCT podcast_id, episode_id FROM ages),
new AS (SELECT DISTINCT podcast_id, episode_id FROM ages WHERE days_since_release BETWEEN 0 AND 14)
SELECT e.user_id, n.podcast_id, n.episode_id, count(DISTINCT e.episode_id) AS completed_episodes
FROM new n JOIN catalogue c ON n.podcast_id = c.podcast_id JOIN stg_events e ON e.episode_id = c.episode_id
WHERE e.event_type = 'complete' AND e.user_id IN (SELECT user_id FROM stg_users)
  AND NOT EXISTS (SELECT 1 FROM stg_events t WHERE t.user_id = e.user_id AND t.episode_id = n.episode_id)
GROUP BY ALL"""

_REPORTS = {
    "top_episodes_past_7_days": TOP_EPISODES_PAST_7_DAYS_SQL,
    "listen_through_rate_by_country": LISTEN_THROUGH_RATE_BY_COUNTRY_SQL,
    "power_users_analysis": POWER_USERS_ANALYSIS_SQL,
    "additional_insights": ADDITIONAL_INSIGHTS_SQL,
    "country_engagement": COUNTRY_ENGAGEMENT_SQL,
    "episode_performance_dashboard": EPISODE_PERFORMANCE_DASHBOARD_SQL,
}
REFRESH_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, DATE '2024-05-01' AS analysis_date, (SELECT count(*) FROM ({statement})) AS row_count"
    for name, statement in _REPORTS.items()
)

_ALL_CHECKS = " UNION ALL ".join(_check_sql(*c) for c in _STAGING_CHECKS + _INTERMEDIATE_CHECKS + _MART_CHECKS)

REFRESH_QUALITY_CHECKS_SQL = f"""
SELECT n.relation, n.check_name, o.failures AS previous_failures, n.failures, n.status,
  n.status = 'fail' AND o.status <> 'fail' AS newly_failing
FROM ({UNION_CTES} {_ALL_CHECKS}) n JOIN ({MODEL_CTES} {_ALL_CHECKS}) o USING (relation, check_name)"""

_TABLES = {"stg_events": "stg_events", "stg_users": "stg_users", "stg_episodes": "stg_episodes",
           "int_events_enriched": "int_events_enriched", "int_session_metrics": "int_session_metrics",
           "dim_users": "dim_users", "dim_episodes": "dim_episodes", "fact_listening_sessions": "fact",
           "mart_daily_user_activity": "daily"}
_ROW_COUNTS = " UNION ALL ".join(f"SELECT '{name}' AS relation, count(*) AS n FROM {t}" for name, t in _TABLES.items())

PROCESS_EVENT_DELIVERY_SQL = f"""
SELECT relation, any_value(n.n) AS row_count, any_value(o.n) AS previous_row_count, count(c.check_name) AS checks,
  count(CASE WHEN c.status = 'fail' THEN 1 END) AS failed_checks, count(CASE WHEN c.status = 'warn' THEN 1 END) AS warned_checks,
  CASE WHEN failed_checks > 0 THEN 'fail' WHEN warned_checks > 0 THEN 'warn' ELSE 'pass' END AS status
FROM ({UNION_CTES} {_ROW_COUNTS}) n JOIN ({MODEL_CTES} {_ROW_COUNTS}) o USING (relation)
  LEFT JOIN ({UNION_CTES} {_ALL_CHECKS}) c USING (relation)
GROUP BY relation"""

HOMEPAGE_AUDIENCES_SQL = f"""{MODEL_CTES}, {_COMPLETIONS},
ages AS ({EPISODE_AGE_SQL.replace(MODEL_CTES, '')}),
catalogue AS (SELECT DISTINCT podcast_id, episode_id FROM ages),
new AS (SELECT DISTINCT podcast_id, episode_id FROM ages WHERE days_since_release BETWEEN 0 AND 14)
SELECT DISTINCT n.podcast_id, n.episode_id, c.user_id
FROM new n JOIN catalogue k ON n.podcast_id = k.podcast_id AND n.episode_id <> k.episode_id
  JOIN completions c ON c.episode_id = k.episode_id"""

EPISODE_SEARCH_INDEX_SQL = f"""{MODEL_CTES},
terms AS (
  SELECT DISTINCT lower(term) AS term, episode_id
  FROM (SELECT episode_id, unnest(regexp_extract_all(title, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS term FROM stg_episodes)
  WHERE regexp_matches(term, '[\\p{{L}}\\p{{Nd}}]')),
heard AS (SELECT episode_id, count(DISTINCT user_id) AS listeners FROM stg_events GROUP BY episode_id)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY coalesce(listeners, 0) DESC, episode_id) AS search_rank,
  episode_id, coalesce(listeners, 0) AS listeners, count(*) OVER (PARTITION BY term) AS term_episodes
FROM terms LEFT JOIN heard USING (episode_id)"""

LISTENING_SITTINGS_SQL = _q("""
SELECT user_id, min(event_timestamp) AS sitting_start, max(event_timestamp) AS sitting_end, count(*) AS events,
  count(DISTINCT episode_id) AS episodes,
  count(DISTINCT CASE WHEN event_type = 'complete' THEN episode_id END) AS episodes_completed,
  CAST(sum(CASE WHEN event_type IN ('play', 'complete') THEN coalesce(duration_seconds, 0) ELSE 0 END) AS BIGINT) AS total_listen_duration
FROM (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_timestamp RANGE UNBOUNDED PRECEDING) AS sitting
  FROM (SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
          <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
        FROM distinct_events WHERE event_timestamp IS NOT NULL))
GROUP BY user_id, sitting""")
