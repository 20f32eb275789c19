"""Structured Streaming jobs that keep operational results current as rows arrive.

`jobs` holds the streaming queries; `sinks` the idempotent micro-batch
change logs they write to and the readers of their current tables.
"""
