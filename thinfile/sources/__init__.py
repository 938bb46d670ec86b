"""Readers and writers for tables and files on any file system that Spark supports."""
