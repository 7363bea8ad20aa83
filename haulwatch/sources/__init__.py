"""Batch and streaming readers for input tables in files, databases and Kafka topics."""
