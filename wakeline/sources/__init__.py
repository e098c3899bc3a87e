"""Readers and writers for tables, CSV archives, daily files, topics and shared storage."""
