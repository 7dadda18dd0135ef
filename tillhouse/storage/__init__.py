"""Table storage: immutable Parquet directories in a data lake, committed atomically."""
