"""Data-quality gates, a fact table and fare marts for airline fare extracts, on Apache Spark."""
