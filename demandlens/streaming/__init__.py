"""Structured Streaming jobs: live counters, listings, funnel state and archives."""
