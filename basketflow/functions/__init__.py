"""Column -> Column helpers.  All are built-in Spark expressions (no Python UDFs), save the batch forms in ``text``."""
