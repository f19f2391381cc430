"""handover: Spark jobs that turn raw handset-switch feeds into analysis-ready tables.

The library reads monthly feeds of observed device switches together with audience
profiles (telco, affluence, life stage, home location, household), flattens the
nested before/after device records, enriches every switch with the leaving device's
attributes, and writes wide tables and aggregate reports for a switching dashboard.

Everything runs as DataFrame plans so that Catalyst prunes columns, pushes the
market/period filters into the Parquet scans and picks the join strategy.

Subpackages:
    sources    reading feeds and writing tables
    functions  column expressions (release-year cleaning, geohash cells, ID checks)
    operators  DataFrame -> DataFrame building blocks (flattening, enrichment, skew-safe joins)
    plans      the end-to-end jobs and reports, each a function of (spark, root)
    streaming  Structured Streaming and incremental versions of the jobs
"""

from handover.config import MARKETS, MarketConfig, SkewPolicy

__all__ = ["MARKETS", "MarketConfig", "SkewPolicy"]
