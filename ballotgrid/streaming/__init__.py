"""Structured Streaming jobs that process election results as they arrive.

Each `start_*_stream` function starts a query that maintains tables under one folder and resumes from its
checkpoint when restarted on that folder. The matching `stream_*` job runs it over all available data
and returns the table. No query uses a watermark, because late result sheets must never be dropped.
"""
