"""Structured Streaming jobs that read the files of an input table.

Each entry point takes an ``output`` warehouse, which also holds the stream's checkpoint, and a trigger
configuration, ``pace``. A job restarted with the same output resumes from its checkpoint.
"""
