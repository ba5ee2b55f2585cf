"""Structured Streaming jobs over the transactions topic.

Every job keeps its progress in a checkpoint and writes each micro-batch's
outputs to folders named by batch id, replacing them when a batch is retried,
so a restart neither repeats nor skips records.
"""
