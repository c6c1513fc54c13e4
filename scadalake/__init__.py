"""scadalake: a Spark-native warehouse for wind-turbine SCADA telemetry.

The library loads raw turbine readings (CSV landing files or a raw table),
audits their quality, cleans them (deduplication, per-turbine gap filling,
sequential IQR outlier fences), publishes bronze, silver and gold tables with
a star schema, computes daily statistics and two-sigma anomalies, and trains
linear and logistic models of power output.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst plans it and the work scales with the cluster.

Sub-packages:

* ``functions``  column expressions (date keys, quality predicates)
* ``sources``    CSV and table readers and writers
* ``operators``  quality checks, cleaning, quantiles, star schema, analytics, ML
* ``plans``      end-to-end jobs and named queries over a data folder
* ``streaming``  Structured Streaming ingestion and running aggregates
"""

__version__ = "0.1.0"
