"""Runnable jobs: each takes ``(spark, root)``, where ``root`` is a folder of parquet tables.

These compose sources, operators and sinks into the reports a monitoring or
enrichment team reads.  They return DataFrames and leave actions to the caller.
"""
