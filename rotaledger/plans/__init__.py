"""Batch jobs, grouped by subject area. Each takes `(spark, source)` and keyword parameters.

`source` is a folder of Parquet tables or any `TableSource`. Each job has an equivalent plain SQL
query in the `.sql` file of the same name; see `rotaledger.crosscheck`.
"""
