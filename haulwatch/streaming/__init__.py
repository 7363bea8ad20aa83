"""Structured Streaming jobs.

Each job reads its inputs from the beginning, updates its tables in every micro-batch, resumes from
its checkpoint on restart, and returns its main table once it has caught up. Jobs that must not drop
late data write results immediately and revise them when late rows arrive, instead of waiting for a
watermark.
"""
