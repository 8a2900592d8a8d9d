"""Structured Streaming jobs built from the batch operators.

Every job reads new landing files (or a topic), processes each micro-batch
with the same operators as the batch jobs inside ``foreachBatch``, and keeps
its outputs replay-safe: everything a batch writes is tagged with the batch id
and readers fold distinct batches, so a batch replayed after a restart
replaces itself instead of counting twice.
"""
