"""Batch jobs that read files or tables, handle malformed lines and write the results.

Jobs that parse lines accept a `quarantine` path for malformed input. Without one, they run in
strict mode and fail on any malformed line.
"""
