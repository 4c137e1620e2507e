"""Readers and writers: landed tables, the game topic, partitioned outputs."""
