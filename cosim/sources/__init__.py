"""Readers and writers: Parquet tables, pair files, graph text files, JSON export."""
