"""Counted data ingestion and Spark task telemetry on the DataFrame API.

Two kinds of work live here:

* counted ingestion: move a table from a source to a sink, count its rows in
  the same pass as the write, fire start, success and error hooks and report
  the run as one row (:mod:`sparktally.plans.ingest`);
* task telemetry: fold Spark task-end events, read from a table, from raw
  JSON event logs or from a stream, into nine families of counters keyed by
  host or error text, plus an application-duration gauge
  (:mod:`sparktally.operators.counters`, :mod:`sparktally.plans.telemetry`,
  :mod:`sparktally.streaming`).

Everything is expressed with built-in DataFrame and Structured Streaming
operations so that Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
