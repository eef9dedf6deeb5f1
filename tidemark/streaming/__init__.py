"""Structured Streaming versions of the change-driven jobs.

Each job reads a folder of Parquet files as a stream with a declared schema
and keeps stored tables current with ``foreachBatch``.  Progress is recorded
in a checkpoint, so a stopped job resumes where it left off.  State that must
survive any batching lives in the stored tables, written so that replaying a
batch changes nothing: deliveries and readings carry their own version, and
the newest version of a key always wins.
"""
