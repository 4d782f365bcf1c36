"""Batch jobs and reports, with one package per domain.

Jobs take DataFrames, directories and tables. Each package's `queries` module runs them on an archived
dataset as functions of `(spark, data_dir)`, and its `sql` directory defines the expected results.
"""
