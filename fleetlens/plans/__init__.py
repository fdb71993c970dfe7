"""Batch jobs that run the transforms end to end and store their tables."""
