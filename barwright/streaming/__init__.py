"""Structured Streaming jobs for the live feed and the folder of daily files.

A live *message* is a trade report with a unique `message_id` and an arrival time, `received_at`.
Every job takes any streaming DataFrame of messages and returns the started query.

Most of these jobs accept arbitrarily late trades, so a watermark cannot evict their state. They
store it in tables instead, and each micro-batch accesses only the days for which it has trades.
"""
