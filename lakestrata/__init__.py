"""lakestrata: a medallion (bronze, silver, gold) analytics library on PySpark.

Raw exports and daily landing files become cleaned, deduplicated and enriched
silver tables and aggregated gold reports. Every step is a DataFrame
transformation that Catalyst plans; storage is plain Parquet.

``lakestrata.jobs`` holds ready-to-run jobs over a folder of raw exports,
``lakestrata.plans.pipeline.medallion_refresh`` the whole repeatable refresh,
and ``lakestrata.session.tune_session`` the runtime settings the jobs expect.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs", "session"]
