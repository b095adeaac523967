"""Structured Streaming forms of the jobs: the same transforms over micro-batches.

Every stream is checkpointed, and every write is keyed by micro-batch id or
goes through the exactly-once file sink, so a restart neither loses nor
repeats records.
"""
