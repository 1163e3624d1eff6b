"""Built-in queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where the result can
be expressed in SQL, an equivalent DuckDB statement next to the query serves as its executable
specification.
"""
