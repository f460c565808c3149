"""Structured Streaming jobs that incrementally update a store as files arrive.

None of them uses a watermark: files can arrive weeks late, and late rows must not be dropped.
"""
