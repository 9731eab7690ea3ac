"""DataFrame operators: schemas, counting, sinks, counters and reports."""
