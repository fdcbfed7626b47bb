"""Ready-to-run jobs over a folder of the sales system's parquet tables.

Each job takes a ``SparkSession`` and the folder holding the tables and
returns a DataFrame. SQL constants beside a job state the same result in
plain SQL over the same tables (registered as views under their names); the
test suite runs them on DuckDB and compares.
"""
