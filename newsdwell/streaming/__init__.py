"""Structured Streaming jobs.

Each has a ``start_...`` function that keeps a table up to date from any streaming DataFrame, and
a job function that runs it over the currently available input and returns that table. Progress is
checkpointed, so a restarted job neither loses nor duplicates input.
"""
