"""A search index over episode titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.ranking import numbered

#: Letters, combining marks and decimal digits of any script.
TERM = r"[\p{L}\p{M}\p{Nd}]+"


def title_terms(stg_episodes: DataFrame) -> DataFrame:
    """Distinct ``term, episode_id``: the words of each episode's titles in lower case. Accents stay."""
    terms = stg_episodes.select("episode_id", F.explode(F.regexp_extract_all("title", F.lit(f"({TERM})"))).alias("term"))
    return terms.where(F.col("term").rlike(r"[\p{L}\p{Nd}]")).select(F.lower("term").alias("term"), "episode_id").distinct()


def episode_search_index(stg_episodes: DataFrame, stg_events: DataFrame) -> DataFrame:
    """``term, search_rank, episode_id, listeners, term_episodes``: each word's episodes, most heard first.

    Episodes without listeners come last; ties go by id. Words that very many titles share are ranked by many tasks.
    """
    listeners = stg_events.select("user_id", "episode_id").distinct().groupBy("episode_id").agg(F.count(F.lit(1)).alias("listeners"))
    found = title_terms(stg_episodes).join(listeners, "episode_id", "left").withColumn("listeners", F.coalesce("listeners", F.lit(0)))
    return numbered(found, "term", [F.desc("listeners"), F.col("episode_id")], "search_rank", "term_episodes").select(
        "term", F.col("search_rank").cast("int").alias("search_rank"), "episode_id", "listeners", "term_episodes")
