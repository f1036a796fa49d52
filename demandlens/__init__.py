"""Spark analytics for product demand tests.

A demand test ("fake door") shows a product page for something that does not
exist yet.  Visitors click Buy Now, are told the item is sold out, and may leave
an address for a restock notice.  This package turns the raw feeds of such a
test (the tracking events, the remote event log, the tracking HTTP requests,
the dashboard polls and the browsers' stored counters) into counts, funnels,
attributions, waitlists and quality reports, as batch DataFrame jobs and as
Structured Streaming jobs.
"""

__version__ = "0.1.0"
