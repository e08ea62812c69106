"""Jobs that apply the operators to a directory of incident tables.

Every job is a function of ``(spark, data_dir)`` that returns its main result. Jobs that write
output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

Most modules have a companion ``*_sql`` module with equivalent DuckDB queries, which the tests
use as a reference for the Spark results.
"""
