"""Structured Streaming jobs that maintain stored tables with exactly-once writes across restarts.

None of them sets a watermark, because late data must never be dropped.
"""
