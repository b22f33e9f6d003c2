"""Structured Streaming jobs. Each keeps a table up to date and resumes from its checkpoint with exactly-once semantics.

All take a trigger ``interval`` such as '5 seconds'. Without one, they process all available data and stop.
"""
