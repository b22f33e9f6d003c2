"""Batch jobs that keep stored tables up to date. Each job is safe to rerun after an interruption."""
