"""Readers and writers: operational tables, the versioned table store, snapshots."""
