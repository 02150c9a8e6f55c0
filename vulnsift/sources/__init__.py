"""Readers and writers: project tables, folder trees, ZIP archives, CSV, JSON, keyed tables."""
