"""Batch jobs.

Each module exposes up to three kinds of function:

* lazy DataFrame transformations, which do not trigger a Spark job;
* steps that take a ``Warehouse`` and write to it;
* entry points ``(spark, folder, ...)`` that read an input folder and return the result. Those that
  write tables take an ``output`` location, which defaults to a new warehouse in the shared folder.
"""
