"""The jobs over files as they arrive (Structured Streaming).

Every stream keeps its progress in a checkpoint folder, so stopping and
restarting never loses or repeats a file; writes are either exactly-once file
sinks or idempotent per micro-batch.
"""
