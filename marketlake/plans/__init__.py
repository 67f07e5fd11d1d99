"""End-to-end jobs.

Each job takes a SparkSession and the folder holding the input tables (one
``<table>.parquet`` per table) and returns a DataFrame.  Jobs that store
models write them under the session's shared storage root and return the
stored table read back.  Where a job's result can be stated in SQL, the module
keeps that SQL beside it as a constant named for what it computes; the tests
run it in DuckDB over the same tables and compare.
"""
