"""Training-data jobs over web text: scoring, filtering, deduplication, tokens, chat windows and archives.

Every module has operators that take and return DataFrames, and a thin
``*_job(spark, root)`` that applies one of them to the tables below ``root``.
"""
