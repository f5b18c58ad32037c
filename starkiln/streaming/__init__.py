"""Structured Streaming jobs that incrementally update stored tables.

Data can arrive months late or with incorrect timestamps and must not be dropped, so no watermark could bound a state
store. The stored tables serve as the state instead: each micro-batch is merged into the affected partitions.
"""
