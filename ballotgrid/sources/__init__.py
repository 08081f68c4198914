"""Readers for stored tables and for raw workbooks, text files and JSON documents in the landing zone."""
