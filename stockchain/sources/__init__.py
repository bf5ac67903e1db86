"""Reading and writing tables: Parquet folders, JDBC and stored model tables."""
