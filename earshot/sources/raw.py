"""Raw inputs with their declared all-text schemas.

Raw tables are read exactly as delivered: every declared column is a nullable string and no type
is inferred, so the cleaning rules see the original text. A source that lacks a declared column
fails the read; extra source columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _text_schema(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


EVENT_COLUMNS = ("event_type", "user_id", "episode_id", "timestamp", "duration")
USER_COLUMNS = ("user_id", "signup_date", "country")
EPISODE_COLUMNS = ("episode_id", "podcast_id", "title", "release_date", "duration_seconds")

EVENTS_SCHEMA = _text_schema(*EVENT_COLUMNS)
USERS_SCHEMA = _text_schema(*USER_COLUMNS)
EPISODES_SCHEMA = _text_schema(*EPISODE_COLUMNS)

SCHEMAS = {
    "event_logs": EVENTS_SCHEMA,
    "event_updates": EVENTS_SCHEMA,
    "events": EVENTS_SCHEMA,
    "users": USERS_SCHEMA,
    "episodes": EPISODES_SCHEMA,
}


class MissingColumnError(ValueError):
    """A raw source lacks a declared column."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared all-text schema.

    Parquet: the file schema (footer metadata only) is checked for every declared column, then
    exactly the declared columns are selected and cast to text, so pruning and pushdown still
    reach the scan. CSV: the header must name every declared column; columns are read as text.
    """
    declared = [f.name for f in schema.fields]
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    present = set(df.columns)
    missing = [c for c in declared if c not in present]
    if missing:
        raise MissingColumnError(f"{path}: missing declared column(s) {missing}")
    return df.select(*[df[c].cast("string").alias(c) for c in declared])


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, EVENTS_SCHEMA, fmt)


def read_users(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, USERS_SCHEMA, fmt)


def read_episodes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, EPISODES_SCHEMA, fmt)


def table_path(source_dir: str, name: str) -> str:
    """Path of a raw table stored as ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """Deal an input that arrives in too few splits over ``partitions`` tasks; None or 0 leaves it as it is.

    A delivery written as one large row group is otherwise read, parsed and pre-aggregated by a
    single task. Rows are hashed on all their columns, which keeps no hot user or episode together.
    """
    return df.repartition(partitions, *df.columns) if partitions else df


class RawSources:
    """The raw tables of one delivery folder, read lazily with their declared schemas.

    ``event_partitions`` deals the events out anew after reading, for deliveries in a few huge row
    groups. Without it the session's setting ``spark.earshot.eventPartitions`` counts; by default their own
    splits stay.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet", event_partitions: int | None = None):
        self.event_partitions = event_partitions or int(spark.conf.get("spark.earshot.eventPartitions", "0"))
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_declared(self.spark, table_path(self.source_dir, name), SCHEMAS[name], self.fmt)

    def event_logs(self) -> DataFrame:
        return spread(self._read("event_logs"), self.event_partitions)

    def event_updates(self) -> DataFrame:
        return spread(self._read("event_updates"), self.event_partitions)

    def users(self) -> DataFrame:
        return self._read("users")

    def episodes(self) -> DataFrame:
        return self._read("episodes")
