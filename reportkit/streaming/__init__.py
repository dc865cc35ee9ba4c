"""Structured Streaming jobs that keep their progress in a checkpoint."""
