"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that works on any DataFrame with the named
columns. ``corpus_queries`` applies them to a folder of tables.
"""
