"""The shop's batch pipeline: ingestion, the Silver layer, the star schema, data quality checks and reports."""
