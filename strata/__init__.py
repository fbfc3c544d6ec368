"""strata: a layered order warehouse built on Spark DataFrames.

Landed CSV files become raw text tables (one version per snapshot), raw tables
become typed tables, and typed tables become a star schema of an item-grain
order fact with customer, product, seller and calendar dimensions.  Quality
checks gate what is published, and every load leaves an append-only audit
trail that is folded into current state on read.

Sub-packages:

* ``functions`` -- column expressions (safe casts, calendar parts, measures).
* ``operators`` -- reusable DataFrame operators (first row per key, as-of
  snapshot lookup, orphan detection, table profiles, contract enforcement).
* ``sources``   -- landed files, snapshot-partitioned tables and their writes.
* ``plans``     -- the order-warehouse model expressed with the operators.
* ``streaming`` -- Structured Streaming variants of ingestion and order state.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
