"""Touchline: a football data warehouse on Apache Spark.

Transforms raw snapshots into validated, cleaned, versioned and aggregated tables.
"""

__version__ = "0.1.0"
