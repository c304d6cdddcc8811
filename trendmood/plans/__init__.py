"""Batch jobs and reports. Each report takes a SparkSession and the input data directory."""
