"""Structured Streaming jobs over pair records delivered in batches.

Every job reads a folder where delivered batches land as Parquet files, drops
records whose ``rec_id`` was already seen (state kept in the checkpoint), and
keeps its output current.  All state lives in the checkpoint folder, so a
restarted job resumes where it stopped without counting anything twice.
"""
