"""General-purpose Spark utilities shared across the package."""
