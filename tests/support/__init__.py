"""Test data and independent, single-machine reference implementations of the jobs."""
