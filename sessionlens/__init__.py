"""Session analytics for web access logs on Apache Spark.

The package turns load-balancer access logs into visitor sessions and the
reports built on them: session summaries, mean session time, distinct URLs per
session and the most engaged visitors.  Every step is a ``DataFrame`` function
built from Spark's own expressions, so Catalyst plans it and the work spreads
over the cluster.

Modules:

* ``sessionlens.functions`` - column expressions (client IP, fingerprint, URL, ...)
* ``sessionlens.sources`` - reading and writing logs and reports
* ``sessionlens.operators`` - cleaning, sessionizing, summaries and rankings
* ``sessionlens.plans`` - the composed report runs
* ``sessionlens.streaming`` - the same results kept current over a stream
* ``sessionlens.jobs`` - ready-made jobs over a folder of Parquet tables
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
