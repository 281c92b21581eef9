"""Structured Streaming jobs built from the batch operators.

Every job keeps a checkpoint and writes to an idempotent sink, so a job that
is stopped, loses executors or restarts on its checkpoint neither loses nor
repeats rows.  Sinks that Spark's file sink cannot serve (updated tables,
several outputs per batch) are written per micro-batch into a folder named
after the batch id, overwriting it on a replay of the same batch.
"""
