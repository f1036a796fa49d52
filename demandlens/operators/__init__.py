"""DataFrame-to-DataFrame operators of the demand-test analytics.

Each operator takes and returns DataFrames and chains with ``DataFrame.transform``.
Batch jobs and streaming jobs share them.
"""
