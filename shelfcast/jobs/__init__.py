"""Batch jobs that write their results to caller-supplied paths. All jobs are safe to rerun."""
