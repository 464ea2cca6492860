"""Structured Streaming jobs that incrementally update stored tables from the raw feeds.

Corrections can arrive weeks late and must still be applied, so no job sets a watermark. Metrics do not
depend on arrival order, batching or restarts; alerts reflect the data available when they were raised.
"""
