"""Incremental, restartable versions of the counting jobs."""
