"""Runnable jobs: each reads the feeds from a folder of tables and returns its result."""
