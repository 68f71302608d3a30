"""Data sources and sinks: the change feed, the broker, table files and the warehouse."""
