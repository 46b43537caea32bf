"""Structured Streaming forms of the keyed operators and restartable delivery sinks."""
