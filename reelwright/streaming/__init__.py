"""Incremental versions of the batch jobs, built from the same functions.

Each job stores its checkpoint and result table in its output directory, and resumes from the checkpoint
when rerun with the same directory. No job uses a watermark, because late data must never be dropped.
"""
