"""Structured Streaming jobs over the message feed and landing files.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it stopped. Results land in file sinks, which commit each
micro-batch once, or are merged into snapshot tables from ``foreachBatch``
with merges that give the same table when a batch is replayed.
"""
