"""URL filter: allow and block rules, and a learnt verdict for urls that no rule decides.

Host names run words together (``casinowin``). Each name is split into the likeliest words by their
frequency in the pages' text (unigram Viterbi). The words of host and path then go to a multinomial
naive Bayes model that has learnt from the urls which the rules decide.

Names are segmented once each, and urls with the same words are judged once. Word frequencies are
joined to the parts of the names, so the dictionary may be of any size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.tables import read, stored


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Longest dictionary word, as long as a part of a host name can be, and what an unknown character costs against a word seen once.
LONGEST, UNKNOWN = 63, 5.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def decided(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``length, rule, verdict``; null if none does."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits))


def _best_split(name: str, words: list[dict], total: float) -> list[str]:
    """Likeliest words of a name, given the dictionary words at each of its places."""
    at: dict[int, list[tuple[int, float]]] = {}
    for w in words or []:
        at.setdefault(w["start"], []).append((w["size"], math.log(w["count"] / total)))
    unknown = -math.log(total) - UNKNOWN
    best: list[tuple[float, int]] = [(0.0, 0)] + [(-math.inf, 0)] * len(name)
    for i in range(len(name)):
        for size, score in [*at.get(i, ()), (1, unknown)]:
            if best[i][0] + score > best[i + size][0]:
                best[i + size] = (best[i][0] + score, i)
    out, end = [], len(name)
    while end:
        start = best[end][1]
        out.append(name[start:end])
        end = start
    return out[::-1]


def segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, words``: names split by a dictionary of ``word, count``."""
    names = names.select("name").distinct()
    total = float((counts.agg(F.sum("count")).first()[0] or 0) + 1)
    starts = F.sequence(F.lit(0), F.length("name") - 1)
    parts = F.flatten(F.transform(starts, lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length("name") - i)), lambda n: F.struct(
        i.alias("start"), n.alias("size"), F.substring(F.col("name"), i + 1, n).alias("word")))))
    found = (names.where("name != ''").select("name", F.explode(parts).alias("part")).select("name", "part.*").join(counts, "word")
             .groupBy("name").agg(F.collect_list(F.struct("start", "size", "count")).alias("found")))  # at most LONGEST for each character

    @F.arrow_udf("array<string>")
    def split(name: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([_best_split(n, f, total) for n, f in zip(name.to_pylist(), found.to_pylist())], pa.list_(pa.string()))

    return names.join(found, "name", "left").select("name", split("name", "found").alias("words"))


def judged(pages: DataFrame, rules: Sequence[Rule] = RULES, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``row`` (the columns of ``pages`` but the html), ``host``, ``path``, ``rule`` and ``verdict``.

    Null urls and those without ``://`` have an empty host and path, and no rule; the model judges
    them by how often it has seen either verdict. Where both are equally likely, or nothing was to be
    learnt, the url is allowed. Repeated rows are judged each.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != html_col)).alias("row"), host.alias("host"), path.alias("path"))
    numbers = F.regexp_replace(F.lower("path"), r"\d+", "0")
    rows = stored(rows.withColumn("by", decided(F.col("host"), F.col("path"), rules)).withColumn("path_words", F.filter(F.split(numbers, r"[^\p{L}0]+"), lambda w: w != "")))
    text = F.regexp_replace(F.lower(F.coalesce(html_col, F.lit(""))), r"<[^>]*>", " ")
    counts = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word")).where(F.length("word").between(1, LONGEST)).groupBy("word").count()
    kinds = stored(rows.groupBy("host", "path_words").agg(
        F.count(F.when(F.col("by.verdict") == "block", 1)).alias("block"), F.count(F.when(F.col("by.verdict") == "allow", 1)).alias("allow")))
    names = kinds.select("host").distinct().select("host", F.explode(F.split("host", r"[^\p{L}\p{N}]+")).alias("name"))
    host_words = names.join(segmented(names, stored(counts)), "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))
    tokens = F.concat(F.transform("host_words", lambda w: F.concat(F.lit("host "), w)), F.transform("path_words", lambda w: F.concat(F.lit("path "), w)))
    bags = stored(kinds.join(host_words, "host").withColumn("tokens", tokens).drop("host_words"))
    each = bags.select("host", "path_words", "block", "allow", F.explode("tokens").alias("token"))
    seen = stored(each.groupBy("token").agg(F.sum("block").alias("in_block"), F.sum("allow").alias("in_allow")))
    size = seen.agg(F.count("*"), F.sum("in_block"), F.sum("in_allow")).first()
    urls = kinds.agg(F.sum("block"), F.sum("allow")).first()
    size, urls = [x or 0 for x in size], [x or 0 for x in urls]
    weight = F.log((F.col("in_block") + 1) / float(size[1] + size[0] + 1)) - F.log((F.col("in_allow") + 1) / float(size[2] + size[0] + 1))
    leaning = each.join(seen, "token").groupBy("host", "path_words").agg(F.sum(weight).alias("leaning"))
    prior = math.log((urls[0] + 1) / (urls[1] + 1))
    learnt = F.when(F.coalesce("leaning", F.lit(0.0)) + prior > 0, "block").otherwise("allow")
    return rows.join(leaning, ["host", "path_words"], "left").select("row", "host", "path", F.col("by.rule").alias("rule"), F.coalesce("by.verdict", learnt).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return judged(read(spark, source_dir, "pages")).select("row.page_id", "host", "path", "rule", "verdict")
