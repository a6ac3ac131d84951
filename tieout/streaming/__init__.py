"""Structured Streaming jobs. Each job stores its checkpoint and output tables in a single folder."""
