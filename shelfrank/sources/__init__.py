"""Readers and writers for input tables, dated snapshots, history tables, databases and scratch space."""
