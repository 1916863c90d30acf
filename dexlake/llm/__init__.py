"""Operators that prepare text collections for language-model training.

Each module holds one operator with its general interface and, where a job runs
it over a folder of tables, a function of ``(spark, root)`` that does so.
"""
