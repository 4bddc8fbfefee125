"""posada: lodging and booking data jobs on Spark SQL and Structured Streaming.

Operators are plain functions from DataFrames to DataFrames (``posada.operators``),
built on column expressions from ``posada.functions``.  ``posada.sources`` reads and
writes the stored tables, request logs, JSON exports and snapshots.
``posada.plans`` holds runnable jobs that take a Spark session and a folder of tables.
``posada.streaming`` runs the continuous versions of booking admission, settlement,
activity ingestion and the listing change feed.
"""

__all__ = ["ACTIVE_STATUSES"]

#: Booking statuses that block a listing's dates, compared exactly (case and spaces matter).
ACTIVE_STATUSES = ("confirmada", "pendiente")
