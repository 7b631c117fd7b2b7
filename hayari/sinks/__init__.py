"""Output sinks: Parquet tables with idempotent writes, Kafka topics and reports."""
