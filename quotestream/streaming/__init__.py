"""Structured Streaming pipelines: publishing snapshots to the topic, loading
Bronze, landing raw records and maintaining serving tables.

Each pipeline is a ``readStream`` source, stateless DataFrame transforms and
a sink with a checkpoint, so it resumes after a stop from the last committed
micro-batch. Sinks that are rewritten per batch key their output by batch id
or by a merge that is idempotent, so a replayed micro-batch changes nothing.
"""
