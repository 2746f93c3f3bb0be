"""Business rules of the listening model, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.rounding import rounded_units, round_ratio, units_to_double

# Text written for a NULL part of a session key: the placeholder of the common surrogate-key
# convention (each part cast to text, NULL replaced by this placeholder, parts joined by '-').
KEY_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

# User lifecycle cohorts by days since signup (upper bounds inclusive).
COHORT_UNKNOWN = "Unknown"
COHORT_RECENT = "Recent (0-3 months)"
COHORT_GROWING = "Growing (3-6 months)"
COHORT_LOYAL = "Loyal (6-12 months)"
COHORT_CHAMPION = "Champion (12+ months)"

# Episode length categories by seconds (upper bounds exclusive).
LENGTH_UNKNOWN = "Unknown"
LENGTH_SHORT = "Short (< 40 min)"
LENGTH_MEDIUM = "Medium (40-60 min)"
LENGTH_LONG = "Long (60-75 min)"
LENGTH_EXTENDED = "Extended (75+ min)"

# Episode age categories by days since release (upper bounds inclusive).
AGE_UNKNOWN = "Unknown"
AGE_FRESH = "Fresh (0-2 weeks)"
AGE_CURRENT = "Current (2-8 weeks)"
AGE_CATALOG = "Catalog (2-6 months)"
AGE_ARCHIVE = "Archive (6+ months)"

# Daily engagement levels by summed score (lower bounds inclusive).
LEVEL_HIGH, LEVEL_MEDIUM, LEVEL_LOW, LEVEL_MINIMAL = "High", "Medium", "Low", "Minimal"

POWER_USER_MIN_EPISODES = 3


def session_key(user_id: Column, episode_id: Column, session_date: Column) -> Column:
    """Lower-case hex MD5 of user, episode and yyyy-MM-dd date joined by '-'."""
    parts = [F.coalesce(c.cast("string"), F.lit(KEY_NULL_PLACEHOLDER)) for c in (user_id, episode_id, session_date)]
    return F.md5(F.concat_ws("-", *parts))


def listen_through_rate(listened: Column, length: Column) -> Column:
    """Listening over episode length, 4 places, when both are above 0; otherwise 0 (uncapped)."""
    return F.when((listened > 0) & (length > 0), round_ratio(listened, length, 4)).otherwise(F.lit(0.0))


def interactions(complete: Column, play: Column, pause: Column, seek: Column) -> Column:
    """Weighted interaction count: a completion counts twice."""
    return complete * 2 + play + pause + seek


def engagement_score_units(listened: Column, interaction_count: Column) -> Column:
    """Engagement score in hundredths, as an exact integer.

    0.7 * minutes listened + 0.3 * interactions = (7L + 180I) / 600 rounded to 2 places when
    L > 0, otherwise the interaction count.
    """
    numerator = listened.cast("decimal(38,0)") * 7 + interaction_count.cast("decimal(38,0)") * 180
    return F.when(listened > 0, rounded_units(numerator, F.lit(600), 2)).otherwise(
        (interaction_count * 100).cast("decimal(38,0)")
    )


def engagement_score(listened: Column, interaction_count: Column) -> Column:
    return units_to_double(engagement_score_units(listened, interaction_count), 2)


def user_cohort(days_since_signup: Column) -> Column:
    return (
        F.when(days_since_signup.isNull(), F.lit(COHORT_UNKNOWN))
        .when(days_since_signup <= 90, F.lit(COHORT_RECENT))
        .when(days_since_signup <= 180, F.lit(COHORT_GROWING))
        .when(days_since_signup <= 365, F.lit(COHORT_LOYAL))
        .otherwise(F.lit(COHORT_CHAMPION))
    )


def length_category(seconds: Column) -> Column:
    return (
        F.when(seconds.isNull(), F.lit(LENGTH_UNKNOWN))
        .when(seconds < 2400, F.lit(LENGTH_SHORT))
        .when(seconds < 3600, F.lit(LENGTH_MEDIUM))
        .when(seconds < 4500, F.lit(LENGTH_LONG))
        .otherwise(F.lit(LENGTH_EXTENDED))
    )


def age_category(days_since_release: Column) -> Column:
    return (
        F.when(days_since_release.isNull(), F.lit(AGE_UNKNOWN))
        .when(days_since_release <= 14, F.lit(AGE_FRESH))
        .when(days_since_release <= 60, F.lit(AGE_CURRENT))
        .when(days_since_release <= 180, F.lit(AGE_CATALOG))
        .otherwise(F.lit(AGE_ARCHIVE))
    )


def engagement_level(score_units: Column) -> Column:
    """Level of a daily score given in hundredths: >= 20 High, >= 10 Medium, >= 5 Low."""
    return (
        F.when(score_units >= 2000, F.lit(LEVEL_HIGH))
        .when(score_units >= 1000, F.lit(LEVEL_MEDIUM))
        .when(score_units >= 500, F.lit(LEVEL_LOW))
        .otherwise(F.lit(LEVEL_MINIMAL))
    )


def power_user_flag(episodes: Column, minimum: int = POWER_USER_MIN_EPISODES) -> Column:
    return (episodes >= minimum).cast("int")


def days_between(later, earlier: Column) -> Column:
    """Calendar days from ``earlier`` to ``later`` as BIGINT (negative when earlier is later)."""
    later = later if isinstance(later, Column) else F.lit(later)
    return F.datediff(later, earlier).cast("long")
