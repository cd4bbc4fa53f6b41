"""Structured Streaming jobs: continuous reconciliation, status upkeep, backlog.

Every job writes through ``foreachBatch`` into folders keyed by the batch id,
so a batch replayed after a failure overwrites exactly its own output, and the
stream's checkpoint (under the shared checkpoint root) records progress.
Current tables are read back as "latest batch per key".
"""
