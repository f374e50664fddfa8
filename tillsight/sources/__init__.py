"""Sources and sinks: Parquet tables, CSV files, uploaded lines, JDBC and the catalog."""
