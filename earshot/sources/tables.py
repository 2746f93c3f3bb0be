"""Stored tables and named relations.

A :class:`TableStore` is a folder of Parquet tables, one sub-folder per table. Writes replace a
table's earlier contents; partitioned tables can instead replace only the partitions a write
carries (dynamic partition overwrite). Reading a stored table back cuts the lineage of the plan
that built it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.session import checkpoint_dir


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), gather: bool = True) -> None:
        """Store ``df`` as table ``name``, replacing all earlier contents. With ``gather=False`` the rows of a partition are together already."""
        writer = (clustered(df, partition_by) if gather else df).write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Replace only the partitions of table ``name`` that ``df`` has rows for."""
        (
            clustered(df, partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        writer = clustered(df, partition_by).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """Whether the table is there; any other trouble with reading it is raised."""
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException as problem:
            if problem.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or nothing in it yet
                return False
            raise


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows of a partitioned write by partition value, so each partition gets few files.

    The rebalance hint lets adaptive execution split a hot partition value over several tasks
    and merge small ones, instead of sending every row of one value to one task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def publish_views(frames: Mapping[str, DataFrame]) -> list[str]:
    """Make relations queryable by name in Spark SQL without storing them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, kept in the shared checkpoint folder: computed once, and safe from lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Store a narrow table and have joins send it to all tasks, unless it has more than ``rows`` rows."""
    df = stored(df)
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
