"""Structured Streaming jobs.

Late data is never dropped, so these jobs set no watermark. They keep their state in stored tables
rather than in executor state, which would grow without bound.
"""
