"""Structured Streaming jobs that keep published tables current.

Each job reads a raw table as a stream of appended files, records progress in
a checkpoint folder, and writes each micro-batch so that it takes effect
exactly once: appends are keyed and skip ids already present, and partial results lie in
a partition for each batch, which a repeated batch writes anew (:mod:`~learnlytics.sinks.batches`).
``run_*`` functions process everything available (``availableNow``) and
return the resulting table; calling them again with the same checkpoint
resumes where the previous run stopped.
"""
