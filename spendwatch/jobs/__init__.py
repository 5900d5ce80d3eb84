"""Batch jobs that read a store and commit changes to it. All are safe to rerun."""
