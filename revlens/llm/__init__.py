"""Operators that prepare review and web text as training data for language models.

Each module holds one operator with its own parameters and outputs, and a job ``(spark, root)`` that applies it
to the whole ``documents`` table under ``root``. Jobs stage intermediate tables in the session's shared folder.
"""
