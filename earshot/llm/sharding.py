"""Sharding a corpus by vector bin packing.

Shards should be alike in bytes, words and rows at once. Items are placed one after the other, largest
first, where the dot product of the item with the room left in a shard is highest.

Equal texts form a group and share a shard. The items placed are few however large the corpus is:
small groups are bundled by a hash of their text, and a group that would overfill a shard is
cut into pieces by a hash of the rows. Only the sums of each item reach the packing step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.ranking import numbered
from earshot.llm.tables import read, stored
from earshot.llm.words import WORD

#: Bundles of small groups, for each shard. A group of more than a shard is cut into pieces of their size.
BUNDLES = 200


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item, for items with several sizes (one row each) and equal shards."""
    total = np.maximum(sizes.sum(0), 1e-9)
    need = sizes / total * shards  # parts of one shard's capacity
    room = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), int)
    for i in np.lexsort((np.arange(len(sizes)), -need[:, 0])):
        # What is left counts most where it is scarce for the item; full shards come last.
        fits = (room[:, 0] >= need[i, 0]) if (room[:, 0] >= need[i, 0]).any() else np.ones(shards, bool)
        placed[i] = np.argmax(np.where(fits, room @ need[i], -np.inf)) if fits.sum() < shards or need[i].any() else i % shards
        room[placed[i]] -= need[i]
    return placed


def shards(docs: DataFrame, count: int = 40, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` of each row.

    The size is the text's bytes in UTF-8 plus ``overhead``; a null text counts as empty. Slots number
    the rows of a shard from 0 without gaps. Repeated rows get a slot each. Groups of equal texts stay
    together unless they exceed a shard's share of all bytes, words or rows.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("crc"),
                              F.xxhash64(text).alias("group"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")))
    sums = (F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows"))
    total = rows.agg(*sums).first()
    part = F.greatest(*(F.col(c) * count / max(total[c] or 0, 1) for c in total.asDict()))  # of a shard, by whatever the group has most of
    large = (rows.groupBy("group", "crc").agg(*sums).select("group", "crc", part.alias("part")).where(F.col("part") > 1 / BUNDLES)
             .select("group", "crc", F.when(F.col("part") > 1, F.ceil(F.col("part") * BUNDLES)).otherwise(1).alias("pieces")))
    item = F.when(F.col("pieces").isNull(), F.struct(F.lit(0).cast("long").alias("group"), F.pmod("group", F.lit(count * BUNDLES)).alias("piece"))) \
        .otherwise(F.struct("group", F.pmod(F.xxhash64("id"), F.col("pieces")).alias("piece")))
    rows = stored(rows.join(large, ["group", "crc"], "left").select("id", "size", "crc", "words", item.alias("item")))
    # At most count * BUNDLES bundles, and a few times as many large groups and pieces.
    items = rows.groupBy("item").agg(*sums).orderBy("item").toPandas()
    items["shard"] = pack(items[["size", "words", "rows"]].to_numpy(float), count) if len(items) else []
    places = docs.sparkSession.createDataFrame([(int(i["group"]), int(i["piece"]), int(s)) for i, s in zip(items["item"], items["shard"])], "group long, piece long, shard int")
    placed = rows.join(F.broadcast(places), (F.col("item.group") == F.col("group")) & (F.col("item.piece") == F.col("piece"))).select("id", "size", "crc", "shard")
    return numbered(placed, "shard", [F.col("id"), F.col("crc"), F.col("size")], "slot", "n").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("slot") - 1).alias("slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shards(read(spark, source_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
