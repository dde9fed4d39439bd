"""Batch jobs that connect operators to the tables they maintain."""
