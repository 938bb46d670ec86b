"""Batch jobs.

Most jobs take a SparkSession and ``source``, the location of the lender's tables, and return a DataFrame.
Jobs that write data also take ``output``, which defaults to a new directory under the shared working directory.
Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching job module, used for tests and audits.
"""
