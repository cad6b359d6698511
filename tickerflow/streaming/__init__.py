"""Structured Streaming jobs over the tick message stream."""
