"""Structured Streaming jobs over file sources.

Each ``start_`` function starts and returns a query. Without an ``interval``, the query processes the available data
and stops; with one, it keeps running. A query restarted on the same store resumes from its checkpoint.
"""
