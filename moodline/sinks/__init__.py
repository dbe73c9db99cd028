"""Replay-safe sinks: keyed-cell table, reject table, bulk index files, topic folders."""
