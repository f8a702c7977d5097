"""Structured Streaming jobs that incrementally update tables as rows arrive.

Results do not depend on micro-batch boundaries or restarts.
No job uses a watermark: events can arrive weeks late or be timestamped a year in the future, so
any watermark would drop valid events.
"""
