"""Batch jobs that take paths and settings, as run from the command line."""
