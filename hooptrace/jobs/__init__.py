"""Batch jobs that write to storage and can be safely rerun or resumed after an interruption."""
