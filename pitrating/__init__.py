"""Point-in-time credit-rating reports on Spark.

For a report date the library finds each borrower's latest approved grade,
attaches the identifiers and financial figures that were known when that
rating was recorded, falls back to older statements when the newest has no
usable figures, reads across a legacy-to-current table cut-over and exports
the result as delimited text.

Layout:

* ``sources``   - declared table schemas, validated reads, lake tables, report files
* ``functions`` - column expressions (integer/flag parsing, context decoding, formatting)
* ``operators`` - generic DataFrame operators (latest per key, as-of join, ranked fallback,
  distributed row numbering, validity intervals)
* ``plans``     - the report and its companion analyses, as DataFrame plans
* ``streaming`` - incremental upkeep of per-key tables with Structured Streaming
* ``jobs``      - one callable per named job, taking ``(spark, warehouse_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
