"""Preparation of text, vectors and page addresses for training language models.

Each module holds one operator on DataFrames and a short ``(spark, source_dir)``
query that applies it to its whole table. Operators read the columns they name
and ignore any others, so extra columns never clash with their own.
"""
