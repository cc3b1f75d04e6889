"""Batch jobs that read sources, apply operators, and write and report the results."""
