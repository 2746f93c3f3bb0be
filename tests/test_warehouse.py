"""Stored tables switch in one step: replacement, failed and competing changes, stable names of the jobs' tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earshot.config import Clock
from earshot.plans import jobs, marts
from earshot.session import new_run_dir
from earshot.sources.warehouse import ConflictError, Warehouse


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, new_run_dir(spark, "test_warehouse"))


def _values(df):
    return sorted(r[0] for r in df.collect())


def test_replacing_and_extending(spark, warehouse):
    old = warehouse.replace("t", spark.range(3))
    warehouse.replace("t", spark.range(10, 12))
    assert _values(warehouse.read("t")) == [10, 11] and _values(old) == [0, 1, 2]  # readers keep what they began with
    change = warehouse.change()
    change.append("t", spark.range(1))
    change.write("other", spark.range(2))
    assert _values(change.read("t")) == [0, 10, 11]
    assert _values(warehouse.read("t")) == [10, 11] and not warehouse.exists("other")
    change.commit("first")
    assert _values(warehouse.read("t")) == [0, 10, 11] and warehouse.exists("other")
    assert warehouse.state().deliveries == ["first"]


def test_a_write_that_fails_leaves_the_table_as_it_was(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    with pytest.raises(Exception, match="made up"):
        warehouse.replace("t", spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id")))
    assert _values(warehouse.read("t")) == [0, 1, 2]


def test_an_unfinished_state_is_not_read(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    warehouse._files.create(warehouse._state_file(2), False).close()  # a writer that has only begun
    assert _values(warehouse.read("t")) == [0, 1, 2]


def test_competing_changes(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    slow, fast = warehouse.change(), warehouse.change()
    slow.append("t", spark.range(1, 2))
    fast.append("t", spark.range(2, 3))
    fast.write("other", spark.range(1))
    fast.commit()
    with pytest.raises(ConflictError):
        slow.commit()
    assert _values(warehouse.read("t")) == [0, 2]
    replacing = warehouse.change()
    replacing.write("t", spark.range(1))
    warehouse.replace("other", spark.range(7))
    replacing.commit()
    assert warehouse.read("t").count() == 1 and warehouse.read("other").count() == 7


def test_jobs_replace_their_tables(spark, sf0001, data_dir):
    jobs.build_marts(spark, f"{data_dir}/sf0.01")
    larger = jobs.tables(spark).read(marts.FACT).count()
    counts = {r.relation: r.row_count for r in jobs.build_marts(spark, sf0001).collect()}
    stored = jobs.tables(spark)
    assert {name: stored.read(name).count() for name in marts.MARTS} == counts
    assert spark.table(marts.FACT).count() == counts[marts.FACT] < larger


def test_reports_read_only_their_days_of_the_stored_fact(spark, sf0001):
    import datetime as dt

    clock = Clock(analysis_date=dt.date(2024, 3, 6))
    jobs.refresh_reports(spark, sf0001, clock)
    stored = jobs.tables(spark)
    want = jobs.top_episodes_past_7_days(spark, sf0001, clock)
    assert sorted(map(tuple, stored.read("top_episodes_past_7_days").collect())) == sorted(map(tuple, want.collect()))
    from earshot.operators import reports

    plan = reports.top_episodes(stored.read(marts.FACT), stored.read(marts.DIM_EPISODES), clock.analysis_date)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "PartitionFilters" in line and "session_date" in line)
    filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "session_date" in filters and "2024-02-28" in filters and "event_logs" not in plan


def test_validation_counts(spark, sf0001):
    rejected = jobs.quarantine_invalid_events(spark, sf0001)
    counts = {r.outcome: r.row_count for r in jobs.tables(spark).read("event_validation").collect()}
    assert counts.pop("accepted") == jobs.stg_events(spark, sf0001).count() and sum(counts.values()) == rejected.count()


def test_stored_files_are_packed_closely(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    files = list(Path(warehouse.state().tables["t"][0].removeprefix("file:")).glob("*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD" for f in files if pq.ParquetFile(f).metadata.num_rows)
