"""Structured Streaming versions of the ingest jobs.

Every stream is a file source with a declared schema, checkpointed offsets,
and a ``foreachBatch`` sink built on the same batch operators.  Sinks are
idempotent per micro-batch (anti joins on keys, partition replacement, keyed
upserts), so a batch replayed after a failure adds nothing and a restart from
the checkpoint neither loses nor repeats rows.
"""
