"""Analysis pipelines built from the operators, with one package per domain.

In each package, ``queries`` contains functions of ``(spark, data_dir)`` that each run one query on a data directory,
and ``sql`` contains the DuckDB reference SQL that the tests use to validate the exact queries.
"""
