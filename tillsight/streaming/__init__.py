"""Structured Streaming jobs over arriving purchases, uploads and changes.

Every job keeps its progress in a checkpoint under the shared working folder,
so a stopped job resumes where it left off; sinks are either Spark's
exactly-once file sink or writes that are idempotent per micro-batch.
"""
