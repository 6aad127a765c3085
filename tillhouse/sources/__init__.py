"""Sources and sinks: databases, CSV files, broker topics and the Parquet tables that the jobs maintain."""
