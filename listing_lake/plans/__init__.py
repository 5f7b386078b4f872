"""Batch jobs. Each one reads stored data, applies operators and writes or registers the result."""
