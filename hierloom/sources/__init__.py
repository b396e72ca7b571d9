"""Reading and writing the domain tables: Parquet datasets, snapshots, JDBC."""
