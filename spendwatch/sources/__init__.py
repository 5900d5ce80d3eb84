"""Data sources and sinks: CSV deliveries, the table store and scratch storage."""
