"""innsight: Spark-native bronze, silver and gold processing of hotel reservations.

The package turns delivered reservation files and two reference tables into a
validated reservation table and a set of business KPI tables. Every rule is a
built-in Spark expression, so the work stays inside the JVM and scales with the
cluster:

* ``functions``  -- Column-level rules (parsing, recoding, exact rounding).
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, lookups, ordering).
* ``quality``    -- the silver data contract and null profiles.
* ``sources``    -- CSV, Parquet and delivered-line-file readers and writers.
* ``plans``      -- table-building jobs: bronze, silver, gold and deliveries.
* ``streaming``  -- continuous landing and KPI maintenance.

``python -m innsight`` runs the refresh and landing jobs from the command line.
"""

__version__ = "0.1.0"
