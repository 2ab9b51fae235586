"""Readers and writers: declared table schemas, CSV and text-file round trips, stream sources."""
