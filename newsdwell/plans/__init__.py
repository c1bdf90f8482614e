"""Batch jobs, organized by domain.

Each job is a function of ``(spark, data_dir, run)`` that reads its input tables from ``data_dir``,
writes any outputs under ``run.output_root`` and returns its result. Its steps are plain DataFrame
transformations in the same module, which other jobs can reuse without triggering the writes.
"""
