"""Quality-gated batch analytics for a marketplace lake, built on Spark DataFrames.

The package ingests CSV exports into a Parquet raw zone, loads tables under declared
schemas, evaluates data-quality suites as distributed aggregations, promotes only tables
that pass, and builds a year-partitioned order-value table plus reports over it.
"""

__version__ = "0.1.0"
