"""Data sources and sinks: input tables, delivered files and the lakehouse."""
