"""Preparation of text corpora for language-model training.

Each module holds one operator: a function on DataFrames with its own general
interface, and beside it the query ``(spark, data_dir) -> DataFrame`` that runs
it over a folder of tables.
"""
