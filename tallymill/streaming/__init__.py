"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a folder for its tables and checkpoints. It processes all
available data and returns, or keeps running if given a trigger `interval`. When restarted with the
same folder, it resumes from its checkpoint without losing or duplicating rows.

No job sets a watermark, so late data is never dropped.
"""
