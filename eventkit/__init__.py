"""Event analytics on Spark DataFrames and Structured Streaming.

Ride analytics (geofence cleansing, grid-cell popularity over sliding event-time
windows, long-ride alerts and sequence timeouts), shape pattern matching, and
stream enrichment from a key-value store or its changelog, with a restart-safe
time-series sink.

Every operator is a function from DataFrame to DataFrame (usable with
``df.transform``); the jobs in :mod:`eventkit.plans` read tables from a folder and
compose them.
"""

__all__ = ["schemas", "session"]
