"""Retail transaction cleaning, validation and KPI reporting on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` operators that compose with
``DataFrame.transform``, plus jobs that chain them:

* ``tillroll.sources``   -- read and check the input tables, stack the extracts, write outputs
* ``tillroll.functions`` -- column expressions (text normalisation, digests, dates, rounding)
* ``tillroll.operators`` -- cleaning rules, catalog lookups, profiles, gates, KPIs, reports
* ``tillroll.plans``     -- composed batch jobs and the named queries
* ``tillroll.streaming`` -- the incremental and streaming forms of the cleaning job
"""

__version__ = "0.1.0"
