"""I/O layer for log folders, archives, the store, snapshots and databases."""
