"""Operators for preparing language-model training text, written as Spark jobs.

Each module holds one operator with a general interface (DataFrames and
columns in, DataFrames out) and a ``*_job(spark, folder)`` function that runs
it over whole tables with production settings.
"""
