"""Batch jobs and reports. Each is a function that takes (spark, settings) and returns its result.

Each module has a matching ``*_sql`` module with equivalent queries in plain DuckDB SQL. These serve
as a readable specification, and the tests compare job output against them.
"""
