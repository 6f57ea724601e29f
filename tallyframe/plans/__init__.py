"""Jobs: each reads a folder of line tables, composes the operators and returns its result.

Job functions take ``(spark, tables_dir)``, where ``tables_dir`` holds one ``<name>.parquet``
table per input. Jobs that write output put it in a fresh folder under ``spark.checkpoint.dir``.
Where a job's result can be stated in SQL, the module carries that SQL as a constant named
after what it computes; the tests run it in DuckDB over the same tables and compare.
"""
