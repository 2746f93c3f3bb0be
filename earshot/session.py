"""Session settings and shared storage locations.

All event times are UTC. Parsing and date extraction do not depend on the session time zone,
but timestamps are displayed and collected in it, so jobs pin it to UTC.

Stored tables live under the warehouse folder the cluster configures
(``spark.sql.warehouse.dir``); lineage cuts and streaming progress live under the shared
checkpoint folder (``spark.checkpoint.dir``). Both are read from the session. A checkpoint folder
is only set here when the session has none, and then inside the warehouse, never in a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Display and collect timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set inside the warehouse when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        # The session's setting when there is one, else a folder inside the warehouse.
        wanted = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_dir(spark)}/_checkpoints"
        sc.setCheckpointDir(wanted)
        current = sc.getCheckpointDir() or wanted
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the warehouse for the tables one job run stores."""
    return f"{warehouse_dir(spark)}/earshot/{job}-{uuid.uuid4().hex[:12]}"


def new_progress_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint folder for one job's streaming progress."""
    return f"{checkpoint_dir(spark)}/earshot/{job}-{uuid.uuid4().hex[:12]}"
