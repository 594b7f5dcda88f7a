"""End-to-end jobs composed from sources and operators.

Functions that take ``(spark, data_dir)`` read a directory of tables, as described in the README, and
return their result. Any files they write go to ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the equivalent DuckDB SQL for the matching job module.
"""
