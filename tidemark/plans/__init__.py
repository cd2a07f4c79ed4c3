"""Jobs: each reads the stored tables from a data folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)`` and chains the operators of
``tidemark.operators``. Where a job's result can be stated in plain SQL, the
module keeps that statement beside it as a constant named ``<JOB>_SQL``; the
test-suite runs it in DuckDB over the same Parquet tables and compares.
"""
