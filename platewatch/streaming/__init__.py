"""Structured Streaming jobs that update tables incrementally as records arrive.

Each module defines its jobs as classes, followed by ``(spark, data_dir)`` query functions that read an input table
as a stream. Given an ``output`` folder, a query resumes from the checkpoint in that folder and reads only the files
added since its last run.
"""
