"""Column-level building blocks: schemas, quality rules and strict value parsers."""
