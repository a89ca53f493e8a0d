"""Table sources and sinks: Parquet folders, JDBC, CSV export, versioned publishing."""
