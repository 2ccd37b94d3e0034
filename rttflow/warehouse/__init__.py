"""The Parquet star schema: month-partitioned facts and insert-only dimensions."""
