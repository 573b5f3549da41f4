"""Structured Streaming jobs that update tables as files and raw rows arrive.

Till data can arrive days or months late and some till clocks are off by years, so no job uses a watermark and late
rows are never dropped. Each job takes a streaming DataFrame and a store, and returns the running query.
"""
