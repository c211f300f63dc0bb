"""The analyses: DataFrame-in, lazy DataFrame-out functions grouped by subject.

* :mod:`tracelens.plans.machines`    - older-trace machine capacity, outages, inventory
* :mod:`tracelens.plans.failures`    - newer-trace machine failures and repairs
* :mod:`tracelens.plans.scheduling`  - workload mix, evictions, placement, timing
* :mod:`tracelens.plans.resources`   - requested against used CPU and memory
* :mod:`tracelens.plans.collections` - newer-trace collections and instances
* :mod:`tracelens.plans.constraints` - placement constraints against machine attributes
* :mod:`tracelens.plans.risk`        - a learned eviction-risk score

None of them reads a path, collects, caches or prints.  Module-level ``*_SQL``
constants state the same results in plain SQL over tables named after the
trace tables; the test-suite runs them in DuckDB as an independent check.
"""
