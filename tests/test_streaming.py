"""Streaming jobs over several micro-batches equal their batch results."""

from __future__ import annotations

import datetime as dt
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earshot.functions.parsing import parse_event_time
from earshot.plans import jobs


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def feed(sf0001, tmp_path_factory):
    """The smallest delivery split into three files; rows of one listen land in different files."""
    folder = tmp_path_factory.mktemp("feed")
    table = pq.read_table(f"{sf0001}/event_logs.parquet")
    stamps = table.column("timestamp").to_pylist()
    for i in range(3):
        rows = [j for j, t in enumerate(stamps) if zlib.crc32((t or "").encode()) % 3 == i]
        pq.write_table(table.take(rows), f"{folder}/part-{i}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory):
    """The smallest delivery with each table as a folder of part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("event_logs", "event_updates", "users", "episodes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_folder_tables_stream_like_single_files(spark, sf0001, folder_tables):
    got = jobs.stream_clean_events(spark, folder_tables, files_per_batch=1)
    assert _sorted(got) == _sorted(jobs.model_for(spark, sf0001).distinct_events)


def test_restart_reads_each_delivery_once(spark, sf0001, folder_tables):
    got = jobs.stream_sessions_with_restart(spark, folder_tables)
    assert _sorted(got) == _sorted(jobs.model_for(spark, sf0001, events="both").fact)


def test_wrong_device_clocks_do_not_close_days(spark, sf0001, tmp_path):
    """Events that arrive in order of time are all counted, although some are stamped years ahead."""
    events = spark.read.parquet(f"{sf0001}/event_logs.parquet").withColumn("at", parse_event_time(F.col("timestamp")))
    early, late = F.col("at") < "2024-02-10", F.col("at") >= "2024-03-20"
    for part in (early | (F.col("at") > "2024-05-03"), ~early & ~late, late & (F.col("at") <= "2024-05-03")):
        events.filter(part).drop("at").coalesce(1).write.mode("append").parquet(f"{tmp_path}/event_logs.parquet")
    for name in ("users", "episodes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    one, many = (jobs.stream_daily_sessions_watermarked(spark, str(tmp_path), files_per_batch=n) for n in (1000, 1))
    assert one.count() > 0
    assert _sorted(many) == _sorted(one)
