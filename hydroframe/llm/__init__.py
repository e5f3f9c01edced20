"""Operators that turn crawled pages and documents into language-model training data.

Each module holds one operator with its general interface, and one job that
applies it to a stored table: a function of ``(spark, tables_dir)`` returning
a DataFrame.
"""
