"""courtvalue: pay-versus-performance analytics for basketball, built on Spark.

The library turns season statistics and salaries into cost-efficiency
metrics, tier and value labels, year-over-year comparisons, team and
position summaries, and dashboard-ready exports. It also loads and
reconciles the raw feeds and scrapes those tables are built from.

Every operator is a ``DataFrame -> DataFrame`` function made from Spark's
built-in column expressions, so Catalyst can push filters and projections
into the scans and plan joins and aggregations for the cluster it runs on.
"""

__version__ = "0.1.0"
