"""pedalflow: validate, enrich and report on bike-share trip data with Spark.

Every transformation is a plain function from DataFrame to DataFrame built
from Spark's own expressions, so Catalyst can push filters into scans, prune
columns and keep the work inside whole-stage code generation.

Sub-packages:

* ``functions``  -- schemas, rule parameters, column predicates and time helpers
* ``operators``  -- cleaning, contracts, weather enrichment, reports, station
  analytics, profiles, graph ranking and models
* ``sources``    -- table, CSV, JDBC and export-file readers and sinks
* ``plans``      -- whole jobs that read named tables from a folder
* ``streaming``  -- Structured Streaming versions of the ingest and clean jobs
"""

__version__ = "0.1.0"
