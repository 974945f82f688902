"""Incremental jobs on Structured Streaming.

Each stream appends, per micro-batch, rows tagged with the batch id to an
append-only log.  The request counts keep their state in Spark's checkpointed
state store and log the counts that changed; readers take the latest batch
per key.  The clinic streams log what each batch says of its facilities, and
readers merge it.  A batch replayed after a restart appends rows identical to
its first attempt, so restarts neither lose nor double rows, and nothing is
ever deleted.
"""
