"""rebound: recovery analytics for daily demand series on Apache Spark.

The library measures how daily demand, such as transit ridership, recovers after a
disruption. It reshapes wide daily tables into keyed long series, compares and
indexes them against a baseline, profiles weekly and seasonal patterns, flags
anomalies against a centered moving average, rolls series up by month and reports
latest-day indicators. Every operator is a lazy ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so the same code serves six transit modes or
millions of lines on a cluster.

Packages:

* ``rebound.functions`` - column expressions: exact arithmetic, calendar labels, mode labels.
* ``rebound.operators`` - reusable DataFrame operators over keyed long series.
* ``rebound.sources`` - table readers with declared schemas, report-file parsing.
* ``rebound.plans`` - the named jobs (one function per job, taking ``(spark, root)``).
* ``rebound.streaming`` - incremental versions of the feed and report jobs.
"""

__version__ = "0.1.0"
