"""Built-in jobs over a directory of Parquet tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables
also take ``output_dir``, which defaults to a new scratch directory. A companion ``*_sql`` module
defines each module's expected results in plain DuckDB SQL, and the tests compare the two.
"""
