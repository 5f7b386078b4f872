"""Models of the listings, fitted with Spark ML on pre-aggregated, weighted rows."""
