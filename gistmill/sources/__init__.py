"""Readers and writers for shard files, tables and persisted state."""
