"""roadside: food-truck point-of-sale analytics on Spark.

The package turns raw point-of-sale deliveries (order headers and lines), their
dimension tables and daily weather into a flattened order view, a harmonized
orders table kept current from a change feed, and daily per-city sales and
weather metrics.  Everything is expressed with DataFrames, Spark SQL and
Structured Streaming so that Catalyst plans the work and executors do it.

Layout:

* ``sources``    - reading raw Parquet deliveries, bulk and incremental loads.
* ``functions``  - column-level helpers: unit conversions, text parsing,
  bounded broadcast.
* ``operators``  - DataFrame-to-DataFrame transformations: the flattened
  view, daily metrics, reports, data-quality checks, run-log queries,
  approximate sketches, sessions and models.
* ``plans``      - stateful jobs over a lake: tables, change feeds, upserts,
  the refresh jobs and the end-to-end chain.
* ``streaming``  - Structured Streaming versions of the refresh and the
  flatten.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
