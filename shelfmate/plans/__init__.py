"""Batch jobs that read and write directories, and incrementally maintained tables."""
