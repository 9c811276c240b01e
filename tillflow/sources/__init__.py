"""Data sources and sinks: input tables, topics and warehouse tables."""
