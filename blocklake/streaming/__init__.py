"""Structured Streaming variants of the lake load and feed statistics."""
