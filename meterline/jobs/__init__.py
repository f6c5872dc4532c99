"""Batch jobs. Each takes its input and output locations and is safe to rerun after an interruption."""
