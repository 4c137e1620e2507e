"""Structured Streaming jobs over the game topic and landed pitch export files.

Every job keeps its progress (and any state) in a checkpoint folder, so it can
be stopped at any point and restarted to the same final result.
"""
