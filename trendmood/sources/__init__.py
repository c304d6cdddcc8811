"""Readers and writers: input tables, text files, brokers, snapshots and stored tables."""
