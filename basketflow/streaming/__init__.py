"""Structured Streaming jobs: the incremental forms of the batch jobs.

Each job reads a table folder as a file stream, keeps its state in a
checkpoint folder on shared storage and writes through an exactly-once sink,
so a stopped job resumes where it left off.
"""
