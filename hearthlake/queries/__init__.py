"""Entry points that run each job and report on a folder of Parquet extracts: `query(spark, folder)`.

The extracts stand in for the source systems. Queries that publish tables run the production code
against a new scratch lakehouse and return the stored results. Use them to test a change or
investigate a day's data without touching production tables.

Each module has a companion `_sql` module with equivalent DuckDB SQL. The tests compare their results.
"""
