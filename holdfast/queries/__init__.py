"""Predefined queries on a warehouse directory. Each takes `(spark, data_dir)` and uses the business defaults.

Queries that can be expressed in plain SQL have a reference `*_SQL` constant, written in the DuckDB dialect over views
named after the tables. The tests compare each query against its reference SQL. Intermediate output is written to the
shared scratch directory; call the job in `holdfast.plans` or `holdfast.streaming` directly to choose the output path.
"""
