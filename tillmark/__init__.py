"""Promotion, alert, territory and player-contact analytics on Apache Spark.

The package is layered, and each layer depends only on those listed above it:

* ``functions``: column expressions.
* ``sources``: input tables, persisted results, CSV, file listings and the alert document store.
* ``operators``: DataFrame transformations.
* ``plans``: batch jobs, each called as ``job(spark, data_dir, **options)``.
* ``streaming``: jobs that incrementally update a stored table as rows arrive.
"""

__version__ = "0.1.0"
