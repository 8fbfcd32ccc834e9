"""Structured Streaming jobs that keep tables current as export lines and quotes arrive."""
