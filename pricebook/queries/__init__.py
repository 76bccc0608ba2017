"""Predefined queries, each taking a Spark session and a directory of input tables.

Queries that write use a new directory under ``spark.checkpoint.dir``, then read back and return their
output. The input data is never modified. The ``sql`` directory holds plain SQL reference implementations
of most queries, which the tests compare against.
"""
