"""Declared data checks, evaluated as Spark aggregates.

A check counts the rows (or values) that violate it. All row-level checks of one relation, and those of
accepted values, are evaluated together in a single aggregate over that relation (one scan);
uniqueness and referential integrity each add one grouped aggregate or anti join. The result has one row per (relation, check_name) with its failure count and status.

Check kinds:

* ``not_null``          rows where the column is NULL
* ``unique``            distinct non-NULL values found on two or more rows
* ``accepted_values``   distinct non-NULL values outside the accepted list
* ``positive``          rows whose value is not above 0 (NULL passes)
* ``positive_or_null``  same rule as ``positive``
* ``non_negative``      rows whose value is below 0 (NULL passes)
* ``at_most_50``        rows whose value is above 50 (NULL passes)
* ``no_future_events``  rows stamped after the run clock
* ``relationship``      rows whose non-NULL id is absent from the parent relation
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.config import EVENT_TYPES
from earshot.functions.parsing import utc_instant
from earshot.operators.sessions import enrich_events

PASS, FAIL, WARN = "pass", "fail", "warn"


@dataclass(frozen=True)
class Check:
    kind: str
    column: str
    # Failures from which a warn-only check warns; None means any failure fails the run.
    warn_from: int | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}" if self.kind not in ("no_future_events", "rows") else self.kind


#: Rows of a relation with this column stand for as many equal ones. Only checks of single rows may be made on them.
COPIES = "copies"
#: Not a check: counts all rows, beside the checks of a relation.
ROWS = Check("rows", "")


def _row_violation(check: Check, now: dt.datetime | None) -> Column | None:
    if check == ROWS:
        return F.lit(True)
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind in ("positive", "positive_or_null"):
        return c <= 0
    if check.kind == "non_negative":
        return c < 0
    if check.kind == "at_most_50":
        return c > 50
    if check.kind == "no_future_events":
        return c > utc_instant(now)
    return None


def _failures(check: Check, now: dt.datetime | None, copies: bool = False) -> Column | None:
    """The failures of a check as one of many aggregates over its relation; None for a check that needs its own."""
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(~F.col(check.column).isin(*EVENT_TYPES), F.col(check.column)))
    violation = _row_violation(check, now)
    if violation is None:
        return None
    return F.coalesce(F.sum(F.when(violation, F.col(COPIES))), F.lit(0)) if copies else F.count_if(violation)


def _result(relation: str, check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(relation).alias("relation"),
        F.lit(check.name).alias("check_name"),
        failures.cast("long").alias("failures"),
    )


def evaluate(
    relation: str,
    df: DataFrame,
    checks: Sequence[Check],
    now: dt.datetime | None = None,
    parents: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Failure counts of ``checks`` on ``df`` as (relation, check_name, failures, status)."""
    row_checks = [c for c in checks if _failures(c, now) is not None]
    parts: list[DataFrame] = []
    if row_checks:
        counts = df.agg(*[_failures(c, now, COPIES in df.columns).alias(f"f{i}") for i, c in enumerate(row_checks)])
        parts.append(
            counts.select(
                F.inline(F.array(*[_result(relation, c, F.col(f"f{i}")) for i, c in enumerate(row_checks)]))
            )
        )
    for check in checks:
        if check in row_checks:
            continue
        col = F.col(check.column)
        if check.kind == "unique":
            failing = (
                df.filter(col.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
            )
            failures = failing.agg(F.count(F.lit(1)).alias("x"))
        elif check.kind == "relationship":
            parent = (parents or {})[check.column].select(check.column).distinct()
            failures = (
                df.select(check.column)
                .filter(col.isNotNull())
                .join(parent, check.column, "left_anti")
                .agg(F.count(F.lit(1)).alias("x"))
            )
        else:
            raise ValueError(f"unknown check kind {check.kind}")
        parts.append(failures.select(F.inline(F.array(_result(relation, check, F.col("x"))))))
    return graded(reduce(DataFrame.unionByName, parts), checks)


def graded(results: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure counts with their status."""
    warn_from = {c.name: c.warn_from for c in checks if c.warn_from is not None}
    status = F.when(F.col("failures") == 0, F.lit(PASS)).otherwise(F.lit(FAIL))
    for name, threshold in warn_from.items():
        status = F.when(
            F.col("check_name") == name,
            F.when(F.col("failures") >= threshold, F.lit(WARN)).otherwise(F.lit(PASS)),
        ).otherwise(status)
    return results.withColumn("status", status)


STG_EVENTS_CHECKS = (
    Check("not_null", "user_id"),
    Check("not_null", "episode_id"),
    Check("not_null", "event_timestamp"),
    Check("not_null", "event_type"),
    Check("accepted_values", "event_type"),
    Check("positive_or_null", "duration_seconds"),
    Check("no_future_events", "event_timestamp"),
)
STG_USERS_CHECKS = (Check("not_null", "user_id"), Check("not_null", "country"), Check("unique", "user_id"))
STG_EPISODES_CHECKS = (
    Check("not_null", "episode_id"),
    Check("not_null", "duration_seconds"),
    Check("unique", "episode_id"),
    Check("positive", "duration_seconds"),
)
ENRICHED_CHECKS = (
    Check("not_null", "user_id"),
    Check("not_null", "episode_id"),
    Check("not_null", "event_type"),
    Check("not_null", "event_timestamp"),
    Check("not_null", "episode_total_duration"),
    Check("accepted_values", "event_type"),
    Check("positive", "episode_total_duration"),
)
SESSION_CHECKS = (
    Check("not_null", "user_id"),
    Check("not_null", "episode_id"),
    Check("not_null", "session_start"),
    Check("not_null", "session_end"),
    Check("not_null", "session_duration_seconds"),
    Check("not_null", "total_listen_duration"),
    Check("not_null", "session_date"),
    Check("non_negative", "session_duration_seconds"),
    Check("non_negative", "total_listen_duration"),
)


def enriched_kinds(distinct_events: DataFrame, stg_episodes: DataFrame) -> DataFrame:
    """Enriched events as far as their checks tell them apart, with how many there are of each kind.

    The checks only ask whether an event has a user and a time, so events are counted for each episode before they meet the catalogue.
    """
    present = lambda c: F.when(F.col(c).isNotNull(), F.lit(True)).alias(c)
    kinds = distinct_events.groupBy("episode_id", "event_type", present("user_id"), present("event_timestamp")).agg(F.count(F.lit(1)).alias(COPIES))
    return enrich_events(kinds.withColumns({"duration_seconds": F.lit(None), "event_date": F.lit(None)}), stg_episodes, COPIES)


DIM_USERS_CHECKS = STG_USERS_CHECKS
DIM_EPISODES_CHECKS = STG_EPISODES_CHECKS
FACT_CHECKS = (
    Check("not_null", "session_key"),
    Check("not_null", "user_id"),
    Check("not_null", "episode_id"),
    Check("unique", "session_key"),
    Check("non_negative", "listen_through_rate", warn_from=100),
    Check("relationship", "user_id"),
    Check("relationship", "episode_id"),
    Check("at_most_50", "listen_through_rate"),
)


CHECKS = {
    "stg_events": STG_EVENTS_CHECKS,
    "stg_users": STG_USERS_CHECKS,
    "stg_episodes": STG_EPISODES_CHECKS,
    "int_events_enriched": ENRICHED_CHECKS,
    "int_session_metrics": SESSION_CHECKS,
    "dim_users": DIM_USERS_CHECKS,
    "dim_episodes": DIM_EPISODES_CHECKS,
    "fact_listening_sessions": FACT_CHECKS,
}


def counts(relation: str, df: DataFrame, now: dt.datetime | None = None, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """``relation, check_name, failures`` of a relation's declared checks, and its row count under the name ``rows``."""
    return evaluate(relation, df, (*CHECKS.get(relation, ()), ROWS), now, parents).drop("status")


def check(relation: str, relations: Mapping[str, DataFrame], now: dt.datetime | None = None) -> DataFrame:
    """The graded checks of one of several relations given by name; the fact is compared with both dimensions."""
    parents = {"user_id": relations["dim_users"], "episode_id": relations["dim_episodes"]} if relation == "fact_listening_sessions" else None
    return evaluate(relation, relations[relation], CHECKS[relation], now, parents)


def _checked(relations: Mapping[str, DataFrame], now: dt.datetime | None = None) -> DataFrame:
    return reduce(DataFrame.unionByName, (check(name, relations, now) for name in relations))


def staging_checks(stg_events: DataFrame, stg_users: DataFrame, stg_episodes: DataFrame, now: dt.datetime) -> DataFrame:
    return _checked({"stg_events": stg_events, "stg_users": stg_users, "stg_episodes": stg_episodes}, now)


def intermediate_checks(events_enriched: DataFrame, session_metrics: DataFrame) -> DataFrame:
    return _checked({"int_events_enriched": events_enriched, "int_session_metrics": session_metrics})


def mart_checks(dim_users: DataFrame, dim_episodes: DataFrame, fact: DataFrame) -> DataFrame:
    return _checked({"dim_users": dim_users, "dim_episodes": dim_episodes, "fact_listening_sessions": fact})


# --- Violation rows of single checks ----------------------------------------------------------


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value found on two or more rows, with its count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """One row per non-NULL value outside ``values``, with its count."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL passes)."""
    return df.filter(~predicate)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with an equal ``key``."""
    key = key or column
    parents = parent.select(F.col(key).alias(column)).distinct()
    return child.filter(F.col(column).isNotNull()).join(parents, column, "left_anti")


class QualityCheckFailed(UserWarning):
    """A quality run had at least one failing check."""


def warn_of_failures(results: DataFrame) -> None:
    """Tell the caller which checks failed ('warn' is no failure). Callers who want an error turn the warning into one."""
    failing = results.filter(F.col("status") == FAIL).select("relation", "check_name", "failures").collect()
    if failing:
        listed = ", ".join(f"{r.relation}.{r.check_name}={r.failures}" for r in failing)
        warnings.warn(f"{len(failing)} failing checks: {listed}", QualityCheckFailed, stacklevel=3)
