"""Web audience and subscription reporting on Spark.

The package is organised in layers:

* ``sources``   - declared schemas, table readers and table writers (sinks).
* ``functions`` - small Column-level helpers (calendar weeks, safe ratios, text rules).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (active users,
  trend bands, taxonomy, attribution, KPI aggregates).
* ``plans``     - the reports: each takes ``(spark, root, **params)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming jobs that keep reports current as data arrives.
"""

__version__ = "0.1.0"
