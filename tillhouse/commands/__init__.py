"""CLI commands for schedulers and operators. Each is a single Spark application and is safe to rerun."""
