"""Readers and writers: season tables, CSV feeds, report files and partitioned tables."""
