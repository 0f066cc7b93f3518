"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function on DataFrames with its own
parameters, and a function of ``(spark, tables_dir)`` that applies it to a
folder of tables. Nothing else in the library imports this package.
"""
