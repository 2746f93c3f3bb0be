"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source gets a target number of words: its weight's share of all words, but at most
``max_epochs`` times what it has; what it can't use goes to the others by weight. Its documents queue
in shuffled order, and a document's virtual finish time is the source's words up to it over the
source's target. Serving documents by finish time fills all targets side by side, until the budget is
spent. A source whose target exceeds its words is queued again, epoch after epoch.

Running totals are made in two levels, over ranges and then within each, so that neither the largest
source nor the whole queue ever sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.llm.tables import read, stored
from earshot.llm.words import WORD

#: Ranges that one source's shuffled queue, or the common queue, is cut into.
RANGES = 1024


def _running(rows: DataFrame, group: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the running total of ``value`` in each group, by ``part`` (few values) and then ``order``."""
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group, part).agg(F.sum(value).alias("part_sum")).withColumn("ahead", F.coalesce(F.sum("part_sum").over(before), F.lit(0)))
    joined = rows.join(F.broadcast(sums.drop("part_sum")) if not group else sums.drop("part_sum"), [*group, part])
    inside = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn(name, F.col("ahead") + F.sum(value).over(inside)).drop("ahead")


def targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """``source_no, source_size, target, epochs, rest`` from one row of ``source, source_size`` per source.

    ``epochs`` full passes and ``rest`` more words make up the target.
    """
    numbered = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * max_epochs
    by_level = Window.orderBy("ends_at", "source_no")
    everything = Window.partitionBy()
    # Fill all sources at a common level per weight; those that end below it are full at their limit.
    filled = (numbered.withColumn("weight", weight).withColumn("ends_at", full / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                          / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))))
    open_level = F.min(F.when(F.col("ends_at") > F.col("level"), F.struct("ends_at", "source_no", "level"))).over(everything)["level"]
    target = F.when(F.col("ends_at") <= F.coalesce(open_level, F.col("ends_at")), full.cast("double")).otherwise(F.col("weight") * open_level)
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target") + 1e-6, F.col("source_size").cast("double"))), F.lit(0))
    return (filled.withColumn("target", target).withColumn("epochs", epochs)
            .select("source", "source_no", "source_size", "target", "epochs", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)).alias("rest")))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7, keep: Sequence[str] | None = None) -> DataFrame:
    """How often the mix takes each row: ``row`` (its columns, or those to ``keep``), ``size, source_size, target, copies``.

    Sources take the weights in turn, in code point order, a null source last. The size is the number
    of words; null and empty texts have none and are taken once for every epoch of their source.
    Repeated rows queue separately. An empty table gives an empty result.
    """
    sized = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep or docs.columns)).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64(F.lit(seed), id_col, text_col).alias("place"))
    sources = stored(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs))
    budget = sources.agg(F.sum("source_size") - F.sum(F.col("epochs") * F.col("source_size"))).first()[0] or 0
    queue = (sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("part", F.pmod("place", F.lit(RANGES))))
    queue = _running(queue, ["source_no"], "part", ["place", "id"], "size", "served")
    # The time at the document's middle, so that a source ends within half a document of its target.
    half = F.col("size") / 2
    finish = F.try_divide(F.col("epochs") * F.col("source_size") + F.col("served") - half, F.col("target"))
    queue = queue.withColumn("finish", F.coalesce(finish, F.lit(2.0))).withColumn("fits", (F.col("served") - half <= F.col("rest")) & (F.col("rest") > 0))
    # Rows that can't be taken come last, in no order, so they needn't share a range.
    part = F.when(F.col("fits"), F.least(F.floor(F.col("finish") * RANGES), F.lit(2 * RANGES))).otherwise(F.pmod("place", F.lit(RANGES)) + 2 * RANGES + 1)
    queue = queue.withColumn("wanted", F.when(F.col("fits"), F.col("size")).otherwise(0)).withColumn("part", part)
    queue = _running(queue, [], "part", ["finish", "place", "id"], "wanted", "total")
    last = F.col("fits") & (F.col("total") - half <= F.lit(float(budget)))
    return queue.select("row", "size", "source_size", "target", (F.col("epochs") + last.cast("int")).cast("int").alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it."""
    taken = mix(docs, weights, max_epochs).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*(F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with sources weighing 5, 2 and 1 in turn."""
    return mix(read(spark, source_dir, "documents"), keep=["doc_id"]).select("row.doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), (F.col("size") * F.col("copies")).alias("taken"))
