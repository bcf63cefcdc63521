"""DataFrame-to-DataFrame stages: quality, change capture, enrichment, aggregation,
validation and monitoring."""
