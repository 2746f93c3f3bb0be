"""License notices in texts: exact phrases, and an exact set-similarity join with known notices.

Texts are cut into overlapping blocks of words, twice as long as the longest notice, so every notice lies
whole in one of them. A block matches a notice when it holds at least ``containment`` of the notice's
distinct words, in any order and with anything in between. No match is missed and few pairs are compared:

* words are ordered by how many texts hold them, rarest first. A matching block holds one of the notice's
  first words, since it can lack only so many of them (prefix filter). Most texts hold none and end there;
* a block needs as many words as the notice must find in it (length filter);
* from their first common word on, both must have enough words left (positional filter).

What remains is compared in full. Notices are few by nature and go to all tasks; texts are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.tables import read, stored

#: Words are runs of ASCII digits, small letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening sentences of common license notices, with their labels.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc", "Licensed under CC BY"),
    ("cc", "This work is licensed under a Creative Commons Attribution License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), F.lit(f"({WORD})"))


def _texts(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _places(phrase: str) -> Column:
    """Where the words of a phrase stand one after the other in ``words``."""
    def here(i: Column) -> Column:
        found = F.lit(True)
        for k, word in enumerate(phrase.split()):
            found = found & (F.get("words", i + k) == word)
        return found

    return F.when(F.array_contains("words", phrase.split()[0]), F.filter(F.sequence(F.lit(0), F.size("words") - 1), here)).otherwise(F.array().cast("array<int>"))


def _labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES, containment: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_base, first_word, last_word, base_labels, labels, score`` of each row.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word`` are the smallest and largest of
    them (null if there is none). ``labels`` adds those of matching notices; the score is the largest share of a
    matching notice found in one block, or 1 for a text with a phrase. Null and empty texts have no words and no
    labels. Repeated rows and ids are judged row by row; an empty table gives an empty result.
    """
    whole = [re.findall(WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))) for _, text in notices]
    known = [(label, list(dict.fromkeys(words))) for (label, _), words in zip(notices, whole)]
    longest = max(map(len, whole))
    vocabulary = sorted({w for _, words in known for w in words})
    counts = docs.select(F.explode(F.array_intersect(_texts(vocabulary), _words(F.col(f"`{text_col}`")))).alias("word")).groupBy("word").count()
    common = {r.word: r["count"] for r in counts.collect()}  # at most the notices' own words
    ordered = sorted(vocabulary, key=lambda w: (common.get(w, 0), w))
    patterns, openings = [], []
    for n, (label, words) in enumerate(known):
        words = sorted(words, key=ordered.index)
        need = math.ceil(containment * len(words) - 1e-9)
        patterns.append((n, label, words, need))
        openings += [(n, word, at) for at, word in enumerate(words[: len(words) - need + 1])]
    openers = _texts(sorted({word for _, word, _ in openings}))

    begin = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(longest))
    blocks = F.filter(F.transform(begin, lambda i: F.array_intersect(_texts(ordered), F.slice("words", i, 2 * longest))), lambda block: F.arrays_overlap(block, openers))
    places = F.flatten(F.array(*(_places(p) for p in phrases)))
    found = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"), _words(F.col(f"`{text_col}`")).alias("words"))
             .select("row", "id", F.size("words").cast("long").alias("n_words"), places.alias("places"),
                     F.array_compact(F.array(*(F.when(F.size(_places(p)) > 0, F.lit(label)) for p, label in phrases.items()))).alias("base"),
                     F.when(F.arrays_overlap("words", openers), blocks).alias("blocks")))
    found = stored(found)

    spark = docs.sparkSession
    patterns = F.broadcast(spark.createDataFrame(patterns, "notice int, label string, notice_words array<string>, need int"))
    openings = F.broadcast(spark.createDataFrame(openings, "notice int, word string, place int"))
    left = F.least(F.size("block") - F.col("at"), F.size("notice_words") - F.col("place"))  # the common word itself and what follows
    share = F.size(F.array_intersect("block", "notice_words")) / F.size("notice_words")
    matches = (found.select("row", F.explode("blocks").alias("block")).select("row", "block", F.posexplode("block").alias("at", "word"))
               .join(openings, "word").join(patterns, "notice").where((F.size("block") >= F.col("need")) & (left >= F.col("need")))
               .withColumn("share", share).where(F.col("share") * F.size("notice_words") >= F.col("need") - 1e-6)
               .groupBy("row").agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))
    return found.join(matches, "row", "left").select(
        "id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        _labels(F.col("base")).alias("base_labels"), _labels(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License labels of all documents."""
    return scan(read(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")
