"""Structured Streaming jobs that incrementally update stored tables.

Records can be duplicated or arrive days late and must still be counted exactly once, so no job
uses a watermark. Results are independent of arrival order, batch boundaries and restarts.
"""
