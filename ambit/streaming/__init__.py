"""Structured Streaming jobs.

Each job returns a ``DataStreamWriter`` that writes its checkpoint and results under one directory.
It can be started with any trigger. Restarting with the same directory resumes from the checkpoint.
"""
