"""Readers and writers for the delivered formats: CSV with or without a
header, space-separated page counts, JSON lines (plain or gzip), text lines
and GPX tracks."""
