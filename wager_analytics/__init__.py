"""Spark analytics for online-wagering data.

Subpackages:

* ``sources``    typed access to dataset roots, landing lines, JSON Lines, the
                 date-partitioned layout, catalog tables, the transaction state table;
* ``functions``  column helpers: exact money, JSON payload fields, wire form, defaults;
* ``operators``  DataFrame jobs: reports, derivations, quality checks, insights, risk,
                 generation, skew-robust ordered computations;
* ``streaming``  message decoding and routing, stream sources and sinks, streaming
                 queries;
* ``plans``      runnable jobs taking ``(spark, dataset_root)``.

Run ``python -m wager_analytics list`` for the jobs.
"""

__version__ = "0.1.0"
