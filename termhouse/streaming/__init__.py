"""Structured Streaming jobs that incrementally update stored tables as files arrive.

No job sets a watermark, because activity rows can arrive months late or be duplicated at any time.
"""
