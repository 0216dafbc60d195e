"""Readers and writers for input tables, delimited files, stored tables, snapshots and databases."""
