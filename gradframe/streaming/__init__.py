"""Structured Streaming jobs that read Parquet files from landing directories.

Each ``start_*`` function takes an input and an output directory, and returns the running query.
By default the query stops once it has caught up; with ``keep_running`` it waits for more files.
Restarting with the same output resumes from the checkpoint without data loss or duplicates.
"""
