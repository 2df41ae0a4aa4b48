"""Preparation of text corpora for language-model training.

Each module is one operator over a DataFrame of documents, pages, chat turns
or vectors. Operators take column names and file paths as arguments, return
DataFrames, and keep intermediate tables below ``spark.checkpoint.dir``.
"""
