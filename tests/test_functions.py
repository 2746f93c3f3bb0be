"""Column rules: parsing of raw text, exact rounding, keys and categories."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.functions import metrics, parsing, rounding


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10, 0, 0)),
        ("2024-01-01 10:00:00.123456", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
        ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10, 0, 0)),
        ("2024-01-01 10:00:00Z", dt.datetime(2024, 1, 1, 10, 0, 0)),
        ("2024-01-01T10:00:00+02:00", dt.datetime(2024, 1, 1, 8, 0, 0)),
        ("2024-01-01T10:00:00.5-05:30", dt.datetime(2024, 1, 1, 15, 30, 0, 500000)),
        ("1970-01-01T01:00:00+02:00", dt.datetime(1969, 12, 31, 23, 0, 0)),
        ("2024/03/02 10:00:00", dt.datetime(2024, 3, 2, 10, 0, 0)),
        ("2024-02-30 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("1709373600", None),
        ("not-a-time", None),
        ("2024", None),
        ("2024-03", None),
        ("2024/03/02T10:00:00", None),
        (" 2024-01-01 10:00:00", None),
    ],
)
def test_event_time_grammar(spark, text, expected):
    assert _one(spark, parsing.parse_event_time, text) == expected


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-01 23:30:00",)], "x string")
        row = df.select(parsing.utc_date(parsing.parse_event_time(F.col("x"))).alias("d"),
                        parsing.utc_hour(parsing.parse_event_time(F.col("x"))).alias("h")).first()
        assert (row.d, row.h) == (dt.date(2024, 1, 1), 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "text, expected",
    [("60", 60), (" 60", 60), ("12.5", 13), ("-12.5", -13), ("0.5", 1), ("1e3", 1000), ("12.0", 12), ("-1", -1),
     ("2147483647", 2147483647), ("2147483648", None), ("999999", 999999), ("NaN", None), ("null", None),
     ("abc", None), ("", None), (None, None)],
)
def test_duration_text(spark, text, expected):
    assert _one(spark, parsing.parse_duration, text) == expected


def test_trim_edges_removes_space_tab_and_no_break_space(spark):
    assert _one(spark, parsing.trim_edges, " \t Pilot   ") == "Pilot"
    assert _one(spark, parsing.trim_edges, "A B") == "A B"


def test_strict_date_fails_the_job_on_other_text(spark):
    assert _one(spark, lambda c: parsing.strict_date(c, "signup"), "2024-02-01") == dt.date(2024, 2, 1)
    assert _one(spark, lambda c: parsing.strict_date(c, "signup"), "") is None
    with pytest.raises(Exception, match="not a yyyy-MM-dd date"):
        _one(spark, lambda c: parsing.strict_date(c, "signup"), "01/02/2024")


def test_strict_int_fails_the_job_on_other_text(spark):
    assert _one(spark, lambda c: parsing.strict_int(c, "length"), "-1") == -1
    with pytest.raises(Exception, match="not an integer"):
        _one(spark, lambda c: parsing.strict_int(c, "length"), "12.5")


def _exact(n: int, d: int, p: int) -> float:
    return float((Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-p), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=40),
       st.integers(0, 4))
def test_round_ratio_matches_decimal_half_away_from_zero(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.y for r in df.select(rounding.round_ratio(F.col("n"), F.col("d"), places).alias("y")).collect()]
    assert got == [_exact(n, d, places) for n, d in pairs]


def test_round_ratio_ties_and_zero_divisor(spark):
    df = spark.createDataFrame([(603, 600), (-3, 600), (1, 0)], "n long, d long")
    got = [r.y for r in df.select(rounding.round_ratio(F.col("n"), F.col("d"), 2).alias("y")).collect()]
    assert got == [1.01, -0.01, None]


def test_engagement_score_rule(spark):
    df = spark.createDataFrame([(0, 1), (1, 1), (2700, 6), (-5, 2)], "l long, i long")
    got = [r.s for r in df.select(metrics.engagement_score(F.col("l"), F.col("i")).alias("s")).collect()]
    # (7L + 180I) / 600 to 2 places when L > 0, else I.
    assert got == [1.0, 0.31, 33.3, 2.0]


def test_session_key_writes_a_placeholder_for_null_parts(spark):
    df = spark.createDataFrame([("u1", "e1", None), ("u1", "e1", dt.date(2024, 4, 24))], "u string, e string, d date")
    keys = [r.k for r in df.select(metrics.session_key(F.col("u"), F.col("e"), F.col("d")).alias("k")).collect()]
    import hashlib

    assert keys[0] == hashlib.md5(b"u1-e1-" + metrics.KEY_NULL_PLACEHOLDER.encode()).hexdigest()
    assert keys[1] == hashlib.md5(b"u1-e1-2024-04-24").hexdigest()


@pytest.mark.parametrize("days, cohort", [(None, "Unknown"), (-1, "Recent (0-3 months)"), (90, "Recent (0-3 months)"),
                                          (91, "Growing (3-6 months)"), (180, "Growing (3-6 months)"),
                                          (181, "Loyal (6-12 months)"), (365, "Loyal (6-12 months)"),
                                          (366, "Champion (12+ months)")])
def test_cohort_boundaries(spark, days, cohort):
    assert _one(spark, metrics.user_cohort, days, "long") == cohort


@pytest.mark.parametrize("secs, cat", [(None, "Unknown"), (2399, "Short (< 40 min)"), (2400, "Medium (40-60 min)"),
                                       (3599, "Medium (40-60 min)"), (3600, "Long (60-75 min)"),
                                       (4499, "Long (60-75 min)"), (4500, "Extended (75+ min)")])
def test_length_category_boundaries(spark, secs, cat):
    assert _one(spark, metrics.length_category, secs, "int") == cat


@pytest.mark.parametrize("days, cat", [(None, "Unknown"), (-3, "Fresh (0-2 weeks)"), (14, "Fresh (0-2 weeks)"),
                                       (15, "Current (2-8 weeks)"), (60, "Current (2-8 weeks)"),
                                       (61, "Catalog (2-6 months)"), (180, "Catalog (2-6 months)"),
                                       (181, "Archive (6+ months)")])
def test_age_category_boundaries(spark, days, cat):
    assert _one(spark, metrics.age_category, days, "long") == cat


@pytest.mark.parametrize("units, level", [(499, "Minimal"), (500, "Low"), (999, "Low"), (1000, "Medium"),
                                          (1999, "Medium"), (2000, "High")])
def test_engagement_level_boundaries(spark, units, level):
    assert _one(spark, metrics.engagement_level, units, "long") == level


def test_lenient_casts_give_null(spark):
    assert _one(spark, lambda c: parsing.strict_date(c, "signup", strict=False), "01/02/2024") is None
    assert _one(spark, lambda c: parsing.strict_int(c, "length", strict=False), "12.5") is None
