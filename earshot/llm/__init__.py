"""Operators that prepare text corpora for training language models.

Each module holds one operator that works on any DataFrame with an id and a text column, and a thin
query function ``(spark, source_dir)`` that applies it to a folder of Parquet tables.
"""
