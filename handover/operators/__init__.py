"""DataFrame -> DataFrame building blocks: flattening, enrichment and skew-safe joins."""
