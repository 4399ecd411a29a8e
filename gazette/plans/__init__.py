"""Batch jobs that read a directory of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also take an
``output_dir``, which defaults to a new directory in the shared workspace.
"""
