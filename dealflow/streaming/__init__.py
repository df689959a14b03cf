"""Structured Streaming forms of the insert load, the running totals and the request counts."""
