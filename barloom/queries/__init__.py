"""Predefined queries that take ``(spark, data_dir)`` and read a directory of input tables.

The input directory is never modified: queries that write data use a temporary warehouse seeded
from it. To persist the results, call the jobs in :mod:`barloom.plans` with your own warehouse.
Each ``*_sql`` module holds DuckDB reference SQL for the matching query module, used by the tests.
"""
