"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator that takes a DataFrame of documents or vectors
and names its columns as arguments; ``jobs`` applies them to stored tables.
"""
