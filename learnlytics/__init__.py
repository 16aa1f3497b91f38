"""Reporting tables for a learning-management platform, built on Spark.

The package turns the operational tables of a learning platform (courses,
category tree, users, enrolments, activity counters and the event log) into
flat reporting tables and analyses, as DataFrame transformations:

* ``functions``  -- column expressions (epoch decoding, path splitting, code decoding)
* ``sources``    -- readers for the raw tables (Parquet folders or JDBC) and snapshot landing
* ``sinks``      -- publishing with name-driven column types, replace / append / merge
* ``operators``  -- reusable DataFrame operators (hierarchy flattening, event ordering,
  sketches, graph algorithms)
* ``plans``      -- the report jobs and analyses, each a function of DataFrames plus a
  ``run_*`` wrapper taking ``(spark, source)``
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
