"""Batch jobs.  Each module holds DataFrame-level logic plus ``*_job(spark, folder)``
entry points that read the named tables from ``folder`` and return a lazy result."""
