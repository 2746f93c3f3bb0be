"""Reading the corpus tables and cutting lineage between the steps of a long job."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from earshot.session import checkpoint_dir


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, a single file or a folder of part files."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


#: Most rows in one Arrow batch between Spark and Python. Texts are long: Spark's default of 10,000 rows
#: makes batches that each task holds several times over, outside the heap and in its Python worker.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same rows; their session sends rows to Python in small batches from now on, or in smaller ones if set so."""
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, BATCH_ROWS)
    return df


def stored(df: DataFrame) -> DataFrame:
    """The same rows, kept in the shared checkpoint folder so that no executor has to survive."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_disk(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and checkpoints that no DataFrame needs any more.

    It does so when the driver's JVM collects garbage, which a large heap may put off until a long job has ended.
    What hangs on the latest plan goes only after another query and a further collection, a moment later.
    """
    gc.collect()
    for _ in range(3):
        spark.range(1).count()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.3)
