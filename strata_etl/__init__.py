"""strata_etl: incremental bronze/silver/gold order and customer layers on Spark.

The library turns an append-only order feed, a landing folder of order CSV
files and a customer change feed into quality-checked bronze tables, type 1
and type 2 customer dimensions, an enriched silver table and gold aggregates,
and reports rule outcomes from an event log. Every stage is a DataFrame
transformation; the ``streaming`` package runs the same transformations
incrementally with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
