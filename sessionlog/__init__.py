"""Session-log analytics on Spark.

Turns the logs of a document-search service - a collector's line feed or raw
Windows-1251 session files - into fact tables that tie every shown or opened
document to the search before it, and into reports, estimates and models over
them. Jobs live in :mod:`sessionlog.plans.jobs`, streams and incremental loads
in :mod:`sessionlog.streaming`.
"""

__version__ = "0.1.0"
