"""Table-building jobs: bronze landing, the silver build, gold KPIs and deliveries.

Each module offers pure DataFrame builders, jobs that write tables to given
paths, and ``*_from_tables(spark, folder)`` entry points that read the input
tables stored as ``<folder>/<name>.parquet`` and return the result rows.
"""
