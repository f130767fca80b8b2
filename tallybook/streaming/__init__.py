"""Streaming jobs that incrementally update stored tables.

No job uses a watermark, so late data is never dropped. Results are independent of arrival order,
batch boundaries and restarts.
"""
