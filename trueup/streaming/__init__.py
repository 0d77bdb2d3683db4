"""Structured Streaming versions of jobs whose inputs arrive continuously.

Each stream reads its table's files as they land, keeps its running result
in Spark's state store (checkpointed, so a restart neither loses nor double
counts), and republishes the current result to a table after every batch.
"""
