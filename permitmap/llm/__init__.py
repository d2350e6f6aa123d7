"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and returns a DataFrame; the functions that take
``(spark, location)`` run one operator over a folder of tables with production
parameters. Nothing outside this package depends on it.
"""
