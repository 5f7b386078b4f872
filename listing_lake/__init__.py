"""A data lake for laptop listings on Spark: publish, deliver, catalog, report and query."""

from listing_lake.lake import Lake

__all__ = ["Lake"]
