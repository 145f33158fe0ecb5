"""Reading inputs and writing results: Parquet tables, stores, CSV, Feather, JDBC."""
