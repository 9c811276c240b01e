"""Structured Streaming jobs, including their state management, watermarks and sinks."""
