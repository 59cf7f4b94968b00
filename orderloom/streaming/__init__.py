"""Structured Streaming versions of the loads and monitors.

Each job stores its checkpoint, state and output under one directory. Restarting a job on the same
directory neither loses nor duplicates data.
"""
