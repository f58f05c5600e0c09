"""Structured Streaming jobs that incrementally update tables as logs arrive.

None of the jobs uses a watermark. Rankings are cumulative and rows can arrive weeks late, so
late data is never dropped, and results do not depend on arrival order or micro-batch
boundaries.
"""
