"""Structured Streaming jobs. Each one checkpoints its progress and can be stopped and restarted."""
