"""Structured Streaming jobs.

Each job reads new files from an ``inbox`` directory and writes its tables and checkpoint to ``output``. By default it
processes the available files and returns the resulting table; with a trigger interval in ``every`` (such as
'1 minute') it keeps running. Restarting with the same ``output`` resumes from the checkpoint. Every write is tagged
with the batch id, so replaying a batch after a failure is idempotent. No job uses a watermark, because late rows must
not be dropped. State shared across batches is kept in Spark's state store, so the cost of a batch does not grow with
the number of earlier batches.
"""
