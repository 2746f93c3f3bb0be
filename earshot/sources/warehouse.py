"""Stored tables that are replaced and extended in one step.

A :class:`Warehouse` is a folder of Parquet tables whose files never change. Every write makes new folders;
a numbered state file then says which folders each table consists of, and the highest number counts. So all
tables of a :class:`Change` switch together, readers keep the state they began with, and a job that dies
half-way leaves nothing but folders that no state names. Those, and the folders of earlier states, stay until
somebody deletes them: readers may still use them.

A state also lists the deliveries that its tables contain, so that none is taken in twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from earshot.sources.tables import clustered


_PART = "stored_part"
#: Takes about a quarter less room than Spark's default; hashed keys gain most.
COMPRESSION = "zstd"


class ConflictError(RuntimeError):
    """A table that a change extends was changed by another job meanwhile."""


@dataclass(frozen=True)
class State:
    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    deliveries: list[str] = field(default_factory=list)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        java = spark._jvm
        self._path = java.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        self._text = java.org.apache.commons.io.IOUtils

    def _state_file(self, number: int):
        return self._path(f"{self.root}/_states/{number:012d}.json")

    def state(self) -> State:
        """The latest complete state; an empty one before the first change."""
        folder = self._path(f"{self.root}/_states")
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        for name in sorted((n for n in names if n.endswith(".json") and not n.startswith(".")), reverse=True):
            stream = self._files.open(self._path(folder, name))
            try:
                return State(**json.loads(self._text.toString(stream, "UTF-8")))
            except json.JSONDecodeError:  # still being written
                continue
            finally:
                stream.close()
        return State()

    def read(self, name: str) -> DataFrame:
        return _read(self.spark, self.state(), name)

    def exists(self, name: str) -> bool:
        return name in self.state().tables

    def parts(self, name: str) -> int:
        """How many writes a table consists of."""
        return len(self.state().tables[name])

    def change(self) -> Change:
        return Change(self)

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace one table and return it."""
        change = self.change()
        change.write(name, df, partition_by)
        change.commit()
        return change.read(name)

    def _publish(self, state: State) -> bool:
        """Write a state file; False if another job was faster."""
        try:
            stream = self._files.create(self._state_file(state.number), False)
        except Py4JJavaError:
            if self._files.exists(self._state_file(state.number)):
                return False
            raise
        stream.write(bytearray(json.dumps(state.__dict__).encode()))
        stream.close()
        return True


def _read(spark: SparkSession, state: State, name: str) -> DataFrame:
    if name not in state.tables:
        raise KeyError(f"no stored table {name}")
    parts = state.tables[name]
    # Parts of a partitioned table are read together when their folders look like partitions themselves.
    return spark.read.option("basePath", parts[0].rpartition("/")[0]).parquet(*parts).drop(_PART)


class Change:
    """Writes that nobody else sees before :meth:`commit`. It reads its own writes, and else the state it began with."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.base = warehouse.state()
        self.tables = dict(self.base.tables)
        self._replaced: set[str] = set()
        self._extended: set[str] = set()

    def _part(self, name: str, df: DataFrame, partition_by: Sequence[str], gather: bool = True) -> str:
        path = f"{self.warehouse.root}/{name}/{_PART}={uuid.uuid4().hex[:12]}"
        writer = (clustered(df, partition_by) if gather else df).write.option("compression", COMPRESSION)
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        return path

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), gather: bool = True) -> None:
        """Replace all contents of a table. With ``gather=False`` the rows of a partition are together already."""
        self.tables[name] = [self._part(name, df, partition_by, gather)]
        self._replaced.add(name)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), gather: bool = True) -> DataFrame:
        """Add rows to a table, or begin it, and return them as stored.

        With ``gather=False`` the rows of a partition aren't brought together first. That suits few partitions.
        """
        path = self._part(name, df, partition_by, gather)
        self.tables[name] = [*self.tables.get(name, []), path]
        self._extended.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        return _read(self.spark, State(tables=self.tables), name)

    def exists(self, name: str) -> bool:
        return name in self.tables

    def parts(self, name: str) -> int:
        return len(self.tables[name])

    def commit(self, delivery: str | None = None) -> State:
        """Make all writes visible at once, and note the delivery they came from.

        Tables that others changed meanwhile keep their changes; replacing wins over what was there. If a table
        was extended here and changed elsewhere, or the delivery was handled elsewhere, nothing is changed.
        """
        while True:
            latest = self.warehouse.state()
            clash = [n for n in self._extended - self._replaced if latest.tables.get(n) != self.base.tables.get(n)]
            if clash or delivery in latest.deliveries:
                raise ConflictError(f"changed by another job meanwhile: {clash or delivery}")
            tables = latest.tables | {n: self.tables[n] for n in self._replaced | self._extended}
            state = State(latest.number + 1, tables, latest.deliveries + ([delivery] if delivery else []))
            if self.warehouse._publish(state):
                return state
