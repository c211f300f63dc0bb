"""tracelens: Spark analyses of compute-cluster traces.

The package reads the machine, job, task and usage logs of a cluster trace
(an older CSV generation and a newer nested JSON/Parquet generation) into
typed DataFrames and answers questions about capacity, downtime, workload
mix, evictions, placement, requested against used resources and machine
failures.  Every analysis is a function from DataFrames to a lazy DataFrame,
so it composes with the rest of a Spark job and is planned by Catalyst.

Layout:

* ``tracelens.sources``   - schemas, readers, sinks and ingestion jobs
* ``tracelens.functions`` - column expressions (event codes, ratios, labels)
* ``tracelens.operators`` - generic operators over event logs (sequences,
  rates, correlation, histograms, grids, graph walks, current state)
* ``tracelens.plans``     - the analyses themselves, grouped by subject
* ``tracelens.streaming`` - Structured Streaming versions of a few analyses
* ``tracelens.jobs``      - runnable jobs taking ``(spark, trace_dir)``
"""

__version__ = "0.1.0"
